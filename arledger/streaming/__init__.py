"""Structured Streaming forms of the jobs that follow a live feed."""
