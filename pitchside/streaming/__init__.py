"""Structured Streaming jobs that keep results current while tables arrive."""
