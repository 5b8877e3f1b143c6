"""Vectorized word tokenization that avoids allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstone.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    hash_integers,
)

# Maps A-Z to a-z and non-alphanumeric ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning indices and the vocabulary as a binary array."""
        if not len(self.starts):
            return np.zeros(0, np.int32), pa.array([], pa.large_binary())
        with_gaps = to_binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def to_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, with a newline delimiter after each text."""
    data, offsets = flatten_bytes(texts)
    view = memoryview(data)
    slices = [
        view[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    return np.frombuffer(b"\n".join([*slices, b""]), np.uint8), offsets + np.arange(
        len(offsets)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    raw, text_offsets = to_delimited_bytes(texts)
    data = translate(raw, _CASE_FOLD_TABLE)
    boundaries = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` in eight-byte blocks."""
    blocks = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = hash_integers(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail_blocks = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, hash_integers(tail_blocks ^ hash_integers(offsets)))
    return hashes
