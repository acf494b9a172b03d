"""Spark pipelines that turn monthly bike-share trip files (CSV and ZIP) into dashboard tables and analyses."""

__version__ = "0.1.0"
