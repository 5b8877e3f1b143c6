"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie."""
