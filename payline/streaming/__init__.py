"""Structured Streaming ingestion of the broker log of dividend records."""
