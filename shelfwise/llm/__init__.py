"""Preparing text and embedding corpora for model training: cleaning, deduplication, mixing and packing."""
