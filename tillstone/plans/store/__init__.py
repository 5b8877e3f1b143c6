"""Normalization and customer analytics for the flat sales extract."""
