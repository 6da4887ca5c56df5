"""Structured Streaming jobs over the application log and the rating messages."""
