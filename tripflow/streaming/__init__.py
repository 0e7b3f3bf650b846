"""Structured Streaming jobs that incrementally update trip and telemetry tables."""
