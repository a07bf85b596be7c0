"""Preparing text and vectors for training language models: cleaning, deduplication, tokens and search."""
