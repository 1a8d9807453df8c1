"""Structured Streaming forms of the jobs: restartable ingest and keyed alert streams."""
