"""Structured Streaming jobs: continuous scoring and recommendation."""
