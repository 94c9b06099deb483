"""DataFrame-to-DataFrame operators over pings, timetables and visits."""
