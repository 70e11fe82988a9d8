"""Telemetry on Spark: parse, store, aggregate and report on logs, metrics and traces."""

__version__ = "0.1.0"
