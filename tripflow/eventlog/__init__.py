"""Parse raw event logs from multiple Spark applications into telemetry tables."""
