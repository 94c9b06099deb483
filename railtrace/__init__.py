"""railtrace: rail position-feed analytics on Spark.

The package turns a live vehicle-position feed and a text timetable into stop
visits, travel times, delays and model-ready features, trains and applies
travel-time models, and watches the message broker that carries the feed.
Everything is expressed as DataFrame transformations so Spark can plan,
partition and shuffle the work; Python runs inside tasks only where a feed
codec or an archive reader needs it.
"""

__all__ = ["session"]
