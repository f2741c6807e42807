"""Corpus preparation for language-model training: deduplication, scoring, mixing and sharding."""
