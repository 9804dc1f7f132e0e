"""Structured Streaming jobs and named streaming reports."""
