"""Preparation of language-model training data: filtering, deduplication, tokenizing, packing, search."""
