"""Structured Streaming jobs: event ingest with dead letters, the stateful
per-user buffer engine that keeps pair features fresh, and request scoring.

Every sink is written per micro-batch id with overwrite, so a batch retried
after a failure replaces its own output; together with the query checkpoint
this gives exactly-once tables across restarts.
"""
