"""Constraints, write jobs and reports for the order database."""
