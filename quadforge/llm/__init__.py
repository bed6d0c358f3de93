"""Preparing text for language-model training: scoring, filtering, deduplication, mixing and packing."""
