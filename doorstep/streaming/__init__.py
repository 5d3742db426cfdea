"""Structured Streaming jobs: the load and both marts kept current from a landing folder."""
