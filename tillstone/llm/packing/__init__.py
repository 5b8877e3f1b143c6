"""Packing of documents into training sequences, grouping lexically similar documents together."""
