"""Structured Streaming jobs that incrementally update tables from a stream of files or trips."""
