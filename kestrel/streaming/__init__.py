"""Structured Streaming jobs: incremental ingest, stateful compounding and windowed metrics."""
