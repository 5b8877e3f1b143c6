"""Exact top-k search by inner product, over an impact-ordered index."""
