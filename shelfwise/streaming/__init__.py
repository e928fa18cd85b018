"""Structured Streaming jobs over the sales, review and stock-count feeds."""
