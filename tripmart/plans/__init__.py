"""Idempotent batch jobs composed of sources, operators and sinks."""
