"""Readers, registrations and codecs for the feed's inputs."""
