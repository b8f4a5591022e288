"""SimHash text fingerprinting and near-duplicate search within bounded-size cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from trackbed.kernels.graphs import label_components
from trackbed.llm.kernels.batches import find_run_boundaries, rebatch_by_key

SEED = 42
# Number of hashes per chunk when counting bits. Must fit in a 16-bit counter.
COUNTED_HASHES = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes."""
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED_HASHES):
        bits = np.unpackbits(hashes[start : start + COUNTED_HASHES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_hamming_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs of rows in the same cell whose fingerprints differ in at most ``radius`` bits.

    By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
    bound on their Hamming distance. The exact distance is only computed for pairs not pruned by this bound.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    bounds = find_run_boundaries(cells)
    cell_ends = np.repeat(bounds[1:], np.diff(bounds))
    indices, pairs = np.arange(len(cells)), []
    for offset in count(1):
        indices = indices[indices + offset < cell_ends[indices]]
        candidates = indices[
            np.abs(pivot_distances[indices] - pivot_distances[indices + offset]).max(
                axis=1
            )
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        pairs.append(np.stack([matches, matches + offset]).astype(np.int32))
        if not len(indices):
            return np.concatenate(pairs, axis=1)


def link_cells(
    pivots: Sequence[int], radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges ``src, dst`` connecting near-duplicates in ``cell, fingerprint`` rows sorted by cell."""
    pivot_array = np.array(pivots, np.int64).view(np.uint64)
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        pairs = find_hamming_pairs(
            batch["cell"].to_numpy(), fingerprints.view(np.uint64), pivot_array, radius
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices[pairs])]
        yield pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )
