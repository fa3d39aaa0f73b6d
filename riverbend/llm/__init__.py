"""Operators for preparing language-model training text: cleaning, deduplication, tokenisation and packing."""
