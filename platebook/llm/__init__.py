"""Preparing text documents for language-model training: cleaning, deduplication, sharding, tokens, packing."""
