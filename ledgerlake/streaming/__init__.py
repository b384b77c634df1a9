"""Structured Streaming jobs over the observation feed."""
