"""Structured Streaming versions of the validation and counting jobs."""
