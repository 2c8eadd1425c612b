"""Structured Streaming jobs and the batch-keyed tables they write."""
