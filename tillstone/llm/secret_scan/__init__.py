"""Credential detection and redaction using regex patterns and a conditional random field."""
