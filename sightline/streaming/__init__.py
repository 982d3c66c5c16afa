"""Structured Streaming jobs: ingest, cache writes and lifecycle upkeep from streams."""
