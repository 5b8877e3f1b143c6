"""Detect benchmark items in training text using a positional inverted index."""
