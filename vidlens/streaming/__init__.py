"""Structured Streaming jobs that keep the warehouse current as files land."""
