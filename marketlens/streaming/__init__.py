"""Structured Streaming jobs that keep running results as orders, reviews and uploads arrive."""
