"""Structured Streaming jobs over log and outbound-row streams."""
