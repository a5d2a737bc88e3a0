"""Structured Streaming jobs that keep the targets current."""
