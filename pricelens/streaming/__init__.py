"""Structured Streaming jobs over the incremental price feed."""
