"""Structured Streaming utilities: query triggers, multi-table fan-out and continuous rollups."""
