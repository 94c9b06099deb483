"""Runnable jobs: each takes a session and the folder of landed source tables.

A job reads whole source tables, applies the library's operators and
returns the resulting DataFrame. Jobs whose output is a stored table write
it (below the shared storage root) and return the stored table.
"""
