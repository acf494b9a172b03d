"""Table sinks with idempotent writes, so jobs can be rerun without losing or duplicating rows."""
