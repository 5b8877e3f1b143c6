"""Text encoding with a ``tokenizers`` vocabulary, cached so each distinct word is encoded once.

A byte-level tokenizer pre-tokenizes with a fixed regex before applying merges, so a text can be
split at that regex's guaranteed boundaries and its segments encoded independently. Most segments
repeat, so each worker caches their token ids. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstone.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)
from tillstone.llm.tasks import iter_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 12 << 20
_ENCODED_AT_ONCE = 64 << 10
_JOINED_PIECES = 256


@dataclass(frozen=True)
class Encoder:
    """Encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, never truncating.

    Texts must be valid UTF-8, which ``make_valid_utf8`` ensures in Spark.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> Encoder:
        """Load a tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        cache = _get_encoding_cache(self.definition)
        indices, offsets = cache.look_up(texts)
        sizes = cache.sizes[indices]
        return (
            cache.ids.take(concat_ranges(cache.starts[indices], sizes)),
            sizes_to_offsets(sizes)[offsets],
        )

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        cache = _get_encoding_cache(self.definition)
        indices, offsets = cache.look_up(texts)
        return pa.array(np.diff(sizes_to_offsets(cache.sizes[indices])[offsets]))


class _EncodingCache:
    """Per-process cache of encoded segments. Segment ``i`` has ``sizes[i]`` tokens in ``ids``."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._may_cut = _splits_by_byte_level_pattern(settings)
        self._token_bytes = _token_bytes(settings) if self._may_cut else None
        self._pieces = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, "<u4")
        self.starts = self.sizes = np.zeros(0, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache index and per-text offsets, encoding any cache misses."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget_latest()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        indices = np.full(len(segments.dictionary), -1)
        hits = pc.index_in(self._pieces, segments.dictionary)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(hits.is_valid())
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(segments.dictionary.take(misses))
        return indices.take(segments.indices.to_numpy()), np.searchsorted(
            boundaries, text_offsets
        )

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache new segments, concatenating where safe as long strings encode faster."""
        data, byte_offsets = flatten_bytes(segments)
        if self._may_cut:
            must_split = ~_find_safe_boundaries(data)[byte_offsets]
            must_split[::_JOINED_PIECES] = True
            ids, _ = self._encode_each(to_binary_array(data, byte_offsets[must_split]))
            token_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), byte_offsets
            )
        else:
            ids, token_offsets = self._encode_each(segments)
        self._pieces = pa.concat_arrays([self._pieces, segments])
        self.starts = np.append(self.starts, len(self.ids) + token_offsets[:-1])
        self.sizes = np.append(self.sizes, np.diff(token_offsets))
        self.ids = np.append(self.ids, ids)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = array("I"), []
        for batch_slice in iter_text_batches(strings, _ENCODED_AT_ONCE):
            decoded = [string.decode() for string in strings[batch_slice].to_pylist()]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                sizes.append(len(encoding))
        return np.array(ids, "<u4"), sizes_to_offsets(np.array(sizes, np.int64))

    def _forget_latest(self) -> None:
        """Evict the newest entries, since frequent segments tend to be cached first."""
        num_retained = int(
            np.searchsorted(flatten_bytes(self._pieces)[1][1:], _REMEMBERED_BYTES // 4)
        )
        self._pieces = self._pieces[:num_retained]
        self.starts, self.sizes = self.starts[:num_retained], self.sizes[:num_retained]
        self.ids = self.ids[: self.sizes.sum()]


@lru_cache(maxsize=2)
def _get_encoding_cache(definition: str) -> _EncodingCache:
    return _EncodingCache(definition)


def _splits_by_byte_level_pattern(settings: dict) -> bool:
    """Return whether the byte-level regex alone determines where tokens can be merged."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not settings.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in settings.get("added_tokens", [])
        )
    )


def _token_bytes(settings: dict) -> np.ndarray:
    """Return the byte length of each token by id. The vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    for token in settings.get("added_tokens", []):
        sizes[token["id"]] = len(token["content"].encode())
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(data)``, where the byte-level regex always splits.

    A split is guaranteed between a visible character and a space or line feed, and between an
    ASCII letter or an ideograph and a full stop or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    ends_visible_char = (data > ord(" ")) & (data <= ord("~"))
    # U+00C0 to U+07FF (two bytes, lead byte C3 to DF) contains no whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    # U+5000 to U+8FFF have lead bytes E5 to E8. The CJK comma and full stop are E3 80 81 and E3 80 82.
    punct_starts = np.flatnonzero(data[3:-2] == 0xE3) + 3
    follows_ideograph = (data[punct_starts - 3] >= 0xE5) & (
        data[punct_starts - 3] <= 0xE8
    )
    is_separator = (data[punct_starts + 1] == 0x80) & np.isin(
        data[punct_starts + 2], (0x81, 0x82)
    )
    is_boundary[punct_starts[follows_ideograph & is_separator]] = True
    return is_boundary
