"""Structured Streaming jobs: continuous ingestion, live scoring and traffic windows."""
