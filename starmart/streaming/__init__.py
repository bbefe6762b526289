"""Structured Streaming jobs that incrementally update stored tables as extract files arrive."""
