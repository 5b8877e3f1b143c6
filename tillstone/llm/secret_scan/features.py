"""Tokenisation and feature extraction for the tagger: token shapes, context words and file kind."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import hexdigits, punctuation

import numpy as np
import pyarrow as pa

from tillstone.llm.arrays import (
    flatten_bytes,
    offsets_to_group_ids,
    lookup_sorted,
    reduce_groups,
)
from tillstone.llm.words import Words, to_delimited_bytes, hash_spans, translate

# Context windows for the shape and word features, as offsets from the current token.
SHAPE_OFFSETS = range(-3, 4)
WORD_OFFSETS = range(-5, 3)
# Number of padding tokens around each text, so context windows never cross into another text.
MARGIN = 5

_SPACE, _WORD, _SIGN, _OTHER_SCRIPT = range(4)
_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(5))


def _kind(byte: int) -> int:
    if byte >= 0x80:
        return _WORD if 0xC3 <= byte <= 0xDF else _OTHER_SCRIPT
    if chr(byte).isalnum():
        return _WORD
    return _SIGN if chr(byte) in punctuation else _SPACE


def _char_class_flags(byte: int) -> int:
    if byte >= 0x80:
        return _FOREIGN
    character = chr(byte)
    if character.isalpha():
        return (_LOWER if character.islower() else _UPPER) | _NOT_HEX * (
            character not in hexdigits
        )
    return _DIGIT * character.isdigit()


_BYTE_KIND_TABLE = bytes(map(_kind, range(256)))
_CHAR_CLASS_TABLE = bytes(map(_char_class_flags, range(256)))
_LOWERCASE_TABLE = bytes(range(256)).lower()

# Bin edges used to discretise each numeric feature.
_LENGTH_BINS = [2, 4, 6, 8, 12, 16, 20, 28]
_CLASS_CHANGE_BINS = [1, 2, 4, 8]
_FILE_RATIO_BINS = [0.01, 0.04, 0.12]
_WORD_SHAPE_DIMS = (2 * _NOT_HEX, len(_LENGTH_BINS) + 1, len(_CLASS_CHANGE_BINS) + 1)
# A token is adjacent to the previous token, follows a space, or starts a line.
_NUM_GAP_TYPES = 3
_FIRST_WORD_SHAPE = 128
NUM_SHAPES = _NUM_GAP_TYPES * (_FIRST_WORD_SHAPE + int(np.prod(_WORD_SHAPE_DIMS)))
NUM_FILE_KINDS = (len(_FILE_RATIO_BINS) + 1) ** 3


@dataclass(frozen=True)
class TokenSequence:
    """The tokens of a batch of texts, concatenated into one sequence with padding between texts.

    A token is an alphanumeric run or one punctuation character. Token ``i`` of ``tokens`` is at
    position ``places[i]``. The feature arrays have one entry per position, except ``hashes``, which
    has one per distinct word.
    """

    tokens: Words
    text_bounds: np.ndarray
    places: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    file_kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenSequence:
        """Tokenise the texts and compute their features, treating nulls as empty strings."""
        data, text_bounds = to_delimited_bytes(texts)
        tokens = _tokenize(data, text_bounds)
        token_ids, distinct_tokens = tokens.distinct()
        token_bytes, offsets = flatten_bytes(distinct_tokens)
        shape_ids = _encode_token_shapes(token_bytes, offsets).take(token_ids)
        prev_bytes = data.take(tokens.starts - 1)
        starts_line = prev_bytes == ord("\n")
        text_ids = offsets_to_group_ids(tokens.bounds)
        positions = np.arange(len(text_ids)) + MARGIN * (text_ids + 1)

        def add_padding(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(len(text_ids) + MARGIN * (len(texts) + 1), np.intp)
            padded[positions] = values
            return padded

        hashes = hash_spans(
            translate(token_bytes, _LOWERCASE_TABLE), offsets[:-1], offsets[1:]
        )
        return cls(
            tokens,
            text_bounds,
            positions,
            shapes=add_padding(
                shape_ids * _NUM_GAP_TYPES + (prev_bytes <= ord(" ")) + starts_line
            ),
            words=add_padding(token_ids + 1),
            hashes=np.append(np.uint64(0), hashes),
            file_kinds=add_padding(
                _classify_file_kinds(shape_ids, starts_line, tokens.bounds).take(
                    text_ids
                )
            ),
        )

    def features(self, vocabulary: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each feature's name and per-position values, all below its ``feature_sizes`` entry."""
        word_ids = lookup_sorted(vocabulary, self.hashes).take(self.words)
        for offset in SHAPE_OFFSETS:
            yield f"shape{offset:+}", np.roll(self.shapes, -offset)
        for offset in WORD_OFFSETS:
            yield f"word{offset:+}", np.roll(word_ids, -offset)
        yield "gap", self.shapes % _NUM_GAP_TYPES
        yield "file", self.file_kinds


def feature_sizes(vocabulary: np.ndarray) -> dict[str, int]:
    """Return the cardinality of each feature."""
    return {
        **{f"shape{offset:+}": NUM_SHAPES for offset in SHAPE_OFFSETS},
        **{f"word{offset:+}": len(vocabulary) + 1 for offset in WORD_OFFSETS},
        "gap": _NUM_GAP_TYPES,
        "file": NUM_FILE_KINDS,
    }


def _tokenize(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    kinds = translate(data, _BYTE_KIND_TABLE).copy()
    # Keep the UTF-8 continuation byte of an accented, Greek or Cyrillic letter with its lead byte.
    kinds[np.flatnonzero((data >= 0xC3) & (data <= 0xDF)) + 1] = _WORD
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _SIGN)
    starts = np.flatnonzero(is_boundary[:-1] & (kinds != _SPACE))
    ends = np.flatnonzero(is_boundary[1:] & (kinds != _SPACE)) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def _encode_token_shapes(token_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode punctuation by byte value, and words by character classes, length and class changes."""
    class_flags = translate(token_bytes, _CHAR_CLASS_TABLE)
    base_classes = class_flags & np.uint8(_NOT_HEX - 1)
    class_changes = (base_classes != np.roll(base_classes, 1)).astype(np.int32)
    class_changes[offsets[:-1]] = 0
    token_flags = reduce_groups(np.bitwise_or, class_flags, offsets)
    shape_indices = (
        token_flags,
        np.digitize(np.diff(offsets), _LENGTH_BINS),
        np.digitize(reduce_groups(np.add, class_changes, offsets), _CLASS_CHANGE_BINS),
    )
    word_shapes = _FIRST_WORD_SHAPE + np.ravel_multi_index(
        shape_indices, _WORD_SHAPE_DIMS
    )
    return np.where(token_flags == 0, token_bytes[offsets[:-1]], word_shapes).astype(
        np.int32
    )


def _classify_file_kinds(
    shape_ids: np.ndarray, starts_line: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Distinguish prose from config and code by the ratios of assignments, quotes and line starts."""
    is_assignment = (shape_ids == ord("=")) | (shape_ids == ord(":"))
    is_quote = (shape_ids == ord('"')) | (shape_ids == ord("'"))
    token_counts = np.maximum(np.diff(offsets), 1)
    bin_indices = [
        np.digitize(
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / token_counts,
            _FILE_RATIO_BINS,
        )
        for mask in (is_assignment, is_quote, starts_line)
    ]
    return np.ravel_multi_index(
        bin_indices, [len(_FILE_RATIO_BINS) + 1] * len(bin_indices)
    )
