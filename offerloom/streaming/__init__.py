"""Structured Streaming jobs that keep tables up to date, recover from restarts and never drop late data."""
