"""Structured Streaming jobs: continuous ingestion and continuously updated tables."""
