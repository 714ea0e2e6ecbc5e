"""Readers for the input tables, the profile topic as a stream, and connector settings."""
