"""Structured Streaming jobs and the exactly-once totals stores they write."""
