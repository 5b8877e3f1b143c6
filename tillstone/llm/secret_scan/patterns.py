"""Regex-based secret detection. The tagger adds to these matches but never overrides them."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A secret's location in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Rule(NamedTuple):
    pattern: str
    secret_group: int
    min_length: int


_RULES = {
    "assign": _Rule(
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    "access": _Rule(r"AKIA[A-Z0-9]{16,}", secret_group=0, min_length=20),
    "hex": _Rule(r"[0-9a-f]{24,}", secret_group=0, min_length=24),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Find each rule's leftmost non-overlapping matches that meet its minimum length, per text.

    An assignment's span covers only the value, or starts at the key name with ``whole_matches``.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, secret_group, min_length) in _RULES.items():
        span_group = 0 if whole_matches else secret_group
        # Prefilter with Arrow's regex engine so Python's slower search only runs on matching texts.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            valid_matches = (
                match for match in matches if len(match[secret_group]) >= min_length
            )
            spans[row] += (
                Span(kind, *match.span(span_group)) for match in valid_matches
            )
    return spans
