"""Iterative graph algorithms over edge tables, implemented with joins and aggregations."""
