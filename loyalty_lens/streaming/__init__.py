"""Structured Streaming jobs over the activity feed."""
