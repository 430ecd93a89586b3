"""Preparing text and embeddings for language-model training: cleaning, deduplication, scoring, mixing, packing."""
