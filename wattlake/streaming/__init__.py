"""Structured Streaming jobs: medallion streams, stateful loads and refreshes."""
