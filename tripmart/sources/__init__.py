"""Readers for landing folders, trip files, stored CSV marts and staged tables."""
