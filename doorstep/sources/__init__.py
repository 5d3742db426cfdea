"""Readers and writers at the edges of the jobs: landing folder, feed, warehouse, database."""
