"""Spark jobs for processing trip records and diagnosing Spark performance problems."""

__version__ = "0.1.0"
