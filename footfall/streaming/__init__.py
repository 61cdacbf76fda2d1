"""Structured Streaming versions of the audience and sighting pipelines."""
