"""Structured Streaming: ingestion, windowed aggregates, live visits and scoring.

The transformations are the batch ones applied to streaming frames. Stateful
results are kept in tables that every micro-batch updates by key, so a
stream's table always holds the current answer and a restart resumes from
the checkpoint without losing or repeating rows.
"""
