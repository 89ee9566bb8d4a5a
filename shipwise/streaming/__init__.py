"""Structured Streaming versions of the reports and the row checks."""
