"""Structured Streaming jobs and restart-safe micro-batch tables."""
