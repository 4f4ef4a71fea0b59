"""Structured Streaming jobs that keep play tables and profiles current as plays arrive."""
