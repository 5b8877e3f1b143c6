"""Toxicity scoring with a recurrent network over sliding windows of text."""
