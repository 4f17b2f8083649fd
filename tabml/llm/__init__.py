"""Corpus preparation for language-model training: deduplication, quality, mixing, packing and token files."""
