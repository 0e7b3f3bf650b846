"""Ingestion, validation, aggregation and export of taxi trips."""
