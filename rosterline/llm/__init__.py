"""Corpus preparation for language-model training: deduplication, filtering, scoring, tokens and packing."""
