"""Structured Streaming jobs that incrementally update stored tables between full extracts."""
