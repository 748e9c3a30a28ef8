"""Operators for preparing training text and vectors: search, duplicates, quality, tokens and packing."""
