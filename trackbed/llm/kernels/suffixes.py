"""Winnowing anchor selection and suffix sorting with prefix-hash comparisons, applied per block of bytes."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trackbed.llm.kernels.batches import (
    rebatch_by_bytes,
    flatten_binary,
    find_run_boundaries,
    rebatch_by_key,
)

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 16
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

ANCHOR_SCHEMA = "anchor bigint, chunk bigint, start int, stop int, lead int"


class PolynomialHash:
    """Polynomial rolling hash modulo 2**64: ``text[a:b]`` hashes to ``(sums[b] - sums[a]) * inverses[a]``."""

    def __init__(self, base: int):
        self.base = base
        self.powers = np.empty(0, np.uint64)
        self.inverses = np.empty(0, np.uint64)

    def prefix_sums(self, text: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(text):
            self.powers = np.cumprod(
                np.full(len(text) * 5 // 4 + 1, self.base, np.uint64)
            )
            self.inverses = np.cumprod(
                np.full(len(self.powers), pow(self.base, -1, 1 << 64), np.uint64)
            )
            self.inverses *= np.uint64(self.base)
        return np.cumulative_sum(text * self.powers[: len(text)], include_initial=True)

    def another(self) -> PolynomialHash:
        return PolynomialHash(random.Random(self.base).getrandbits(64) | 1)


def winnow(
    length: int, anchor_length: int, base: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select an anchor for each window of ``length`` bytes: its leftmost substring with the minimum hash.

    Selection depends only on the window's content, so equal windows get equal anchors at equal offsets.
    Consecutive windows sharing an anchor form one row: ``bytes[start:stop]``, with the anchor at offset ``lead``.
    """
    hasher = PolynomialHash(base)
    n_candidates = length - anchor_length + 1
    for block in rebatch_by_bytes(batches, "bytes", BLOCK_BYTES):
        text, bounds = flatten_binary(block["bytes"])
        sums = hasher.prefix_sums(text)
        hashes = (sums[anchor_length:] - sums[:-anchor_length]) * hasher.inverses[
            : len(sums) - anchor_length
        ]
        minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.concatenate(
            [np.arange(low, high - length + 1) for low, high in zip(bounds, bounds[1:])]
        )
        run_bounds = find_run_boundaries(minima[starts])
        first = starts[run_bounds[:-1]]
        last = starts[run_bounds[1:] - 1]
        anchors = (minima[first] & LOW_32_BITS_MASK).astype(np.int64)
        rows = np.searchsorted(bounds, first, side="right") - 1
        offsets = {
            "start": first - bounds[rows],
            "stop": last + length - bounds[rows],
            "lead": anchors - first,
        }
        columns = {
            "anchor": hashes[anchors].view(np.int64),
            "chunk": block["chunk"].take(rows),
        }
        yield pa.record_batch(
            columns
            | {name: values.astype(np.int32) for name, values in offsets.items()}
        )


class Suffixes:
    """The suffixes of ``text`` at ``starts``, truncated to the corresponding ``lengths``."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.longest = int(lengths.max())
        self.text = np.pad(text, (0, self.longest + 1))
        self.starts = starts
        self.lengths = lengths

    def sort(
        self, group_bounds: np.ndarray, hasher: PolynomialHash
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-group suffix array and each entry's longest common prefix (LCP) with its predecessor.

        The hash-based order is verified against the bytes. If a collision corrupted it, retry with another base.
        """
        while True:
            order = self._merge_sort(group_bounds, hasher)
            if (lcp := self._verified_prefixes(order, group_bounds)) is not None:
                return order, lcp
            hasher = hasher.another()

    def _merge_sort(
        self, group_bounds: np.ndarray, hasher: PolynomialHash
    ) -> np.ndarray:
        """Merge all runs of the same width at once, ranking each entry in its sibling run by binary search."""
        sums = hasher.prefix_sums(self.text)
        sizes = np.diff(group_bounds)
        group_starts = np.repeat(group_bounds[:-1], sizes)
        group_ends = np.repeat(group_bounds[1:], sizes)
        order, width = np.arange(len(self.starts)), 1
        while len(indices := np.flatnonzero(group_ends - group_starts > width)):
            run = (indices - group_starts[indices]) // width
            is_right_run = run & 1
            sibling_start = np.minimum(
                group_starts[indices] + (run ^ 1) * width, group_ends[indices]
            )
            low = sibling_start.copy()
            high = np.minimum(sibling_start + width, group_ends[indices])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                pivots = order[middle]
                targets = order[indices[active]]
                lcp = self._common_extension(pivots, targets, sums, hasher.inverses)
                precedes = self._sign(pivots, targets, lcp) < is_right_run[active]
                low[active[precedes]], high[active[~precedes]] = (
                    middle[precedes] + 1,
                    middle[~precedes],
                )
            order[indices - is_right_run * width + low - sibling_start] = order[indices]
            width *= 2
        return order

    def _common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        sums: np.ndarray,
        inverses: np.ndarray,
    ) -> np.ndarray:
        """Binary search for the length of the longest prefix with equal hashes in each pair of suffixes."""
        a = self.starts[left]
        b = self.starts[right]
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        sum_a = sums[a]
        sum_b = sums[b]
        scale_a = inverses[a]
        scale_b = inverses[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            equal = (sums[a + candidate] - sum_a) * scale_a == (
                sums[b + candidate] - sum_b
            ) * scale_b
            lcp = np.where(equal, candidate, lcp)
        return lcp

    def _sign(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Compare suffixes by the byte after their common prefix, returning -1, 0 or 1. End of suffix sorts first."""
        a, b = (
            np.where(
                lcp < self.lengths[side],
                self.text[self.starts[side] + lcp].astype(np.int16),
                -1,
            )
            for side in (left, right)
        )
        return np.sign(a - b)

    def _verified_prefixes(
        self, order: np.ndarray, group_bounds: np.ndarray
    ) -> np.ndarray | None:
        rows = sliding_window_view(self.text, self.longest + 1)[self.starts[order]]
        mismatches = rows[:-1] != rows[1:]
        mismatches[:, -1] = True
        left, right = order[:-1], order[1:]
        lcp = np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )
        out_of_order = self._sign(left, right, lcp) > 0
        boundary_pairs = group_bounds[1:-1] - 1
        out_of_order[boundary_pairs], lcp[boundary_pairs] = False, -1
        if out_of_order.any() or np.bincount(order).max() > 1:
            return None
        return np.concatenate([[-1], lcp])


def search_buckets(
    length: int, base: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``owner, start, stop`` span covered by duplicate substrings in each segment, given input sorted by bucket.

    Sorts both the suffixes at the anchors and the reversed text preceding them. The substring starting
    ``lead`` bytes before an anchor is a duplicate if another segment shares both its LCP interval of
    depth ``lead`` in the backward array and its LCP interval of depth ``length - lead`` in the forward array.

    Also yields the distinct segments of each salted bucket. These are the only rows with non-null ``bytes``.
    """
    hasher = PolynomialHash(base)
    for block in rebatch_by_key(batches, "bucket"):
        text, bounds = flatten_binary(block["bytes"])
        group_bounds = find_run_boundaries(block["bucket"].to_numpy())
        leads = block["lead"].to_numpy()
        anchors = bounds[:-1] + leads
        forward = _LcpIntervals(
            *Suffixes(text, anchors, bounds[1:] - anchors).sort(group_bounds, hasher)
        )
        backward = _LcpIntervals(
            *Suffixes(text[::-1], len(text) - anchors, leads).sort(group_bounds, hasher)
        )
        min_lead = np.full(len(block), length)
        max_lead = np.full(len(block), -1)
        for lead in range(leads.max() + 1):
            segments = np.flatnonzero(
                (backward.reach >= lead) & (forward.reach >= length - lead)
            )
            substring_ids = backward.number(segments, lead) * (
                len(block) + 1
            ) + forward.number(segments, length - lead)
            _, inverse, counts = np.unique(
                substring_ids, return_inverse=True, return_counts=True
            )
            duplicates = segments[counts[inverse] > 1]
            min_lead[duplicates], max_lead[duplicates] = (
                np.minimum(min_lead[duplicates], lead),
                lead,
            )
        offsets = block["offset"].to_numpy().astype(np.int64)
        spans = {
            "owner": block["owner"],
            "start": offsets + leads - max_lead,
            "stop": offsets + leads - min_lead + length,
        }
        yield pa.record_batch(
            spans | {"bytes": pa.nulls(len(block), pa.binary())}
        ).filter(max_lead >= 0)
        if len(salted := np.flatnonzero(block["salted"])):
            codes = block["bytes"].take(salted).dictionary_encode().indices.to_numpy()
            _, distinct = np.unique(
                np.searchsorted(group_bounds, salted, "right") * len(block) + codes,
                return_index=True,
            )
            full_segments = {
                "start": offsets,
                "stop": offsets + np.diff(bounds),
                "bytes": block["bytes"],
            }
            yield pa.record_batch(spans | full_segments).take(salted[distinct])


class _LcpIntervals:
    """Intervals of a suffix array whose entries share a prefix of a given depth."""

    def __init__(self, order: np.ndarray, lcp: np.ndarray):
        self.ranks, self.common = np.argsort(order), lcp
        self.reach = np.maximum(lcp, np.append(lcp[1:], -1))[self.ranks]

    def number(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        return np.cumsum(self.common < depth)[self.ranks[suffixes]]
