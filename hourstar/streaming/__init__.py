"""Structured Streaming versions of the landing loads and order totals."""
