"""Preparation of language-model training text: mixing, deduplication,
classification, tokenizing and search over large document tables."""
