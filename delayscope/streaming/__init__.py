"""Structured Streaming jobs: live minute delays, vehicle routing, snapshot ingest."""
