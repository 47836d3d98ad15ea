"""Structured Streaming jobs over the status and GPS topics."""
