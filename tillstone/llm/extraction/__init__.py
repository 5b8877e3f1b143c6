"""Visible-text extraction from web pages, preserving the layout a browser would show."""
