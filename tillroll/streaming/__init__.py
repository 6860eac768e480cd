"""Structured Streaming jobs that process receipts as they arrive."""
