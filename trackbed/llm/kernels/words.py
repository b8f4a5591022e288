"""Vectorized word tokenization and array helpers for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts:
    """Non-null texts split on ASCII whitespace: ``codes`` indexes ``distinct``; ``lengths`` counts words per text."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed)
        )
        encoded = pc.dictionary_encode(tokens.flatten())
        self.lengths = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).view(np.int64)


def enumerate_group_entries(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's group index and position within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


def lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    """Look up the value for each of ``queries`` in the sorted ``keys``, using ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split the flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values)
    )
