"""Structured Streaming jobs that keep class and model statistics current as rows arrive."""
