"""Structured Streaming jobs that incrementally update tables as order rows arrive."""
