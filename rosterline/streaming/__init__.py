"""Structured Streaming queries and the keyed table's snapshot-plus-change-log storage."""
