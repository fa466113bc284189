"""Preparing text corpora for language-model training: quality, deduplication, search, mixing and packing."""
