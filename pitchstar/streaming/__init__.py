"""Structured Streaming jobs over landing deliveries and page fetches."""
