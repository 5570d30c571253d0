"""Structured Streaming jobs that keep the annual tables current."""
