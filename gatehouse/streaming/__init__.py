"""Structured Streaming entry points for continuous loading."""
