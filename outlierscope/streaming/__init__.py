"""Structured Streaming jobs: continuous line ingestion and continuous scoring."""
