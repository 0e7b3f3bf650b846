"""Diagnostic reports over telemetry tables: changes between runs, bottleneck stages and root causes."""
