"""Structured Streaming jobs that incrementally update stored tables as log files arrive."""
