"""Detect periodic runs in a block of texts using longest common extension (LCE) queries."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from trackbed.llm.kernels.batches import rebatch_by_bytes
from trackbed.llm.kernels.words import (
    TokenizedTexts,
    to_list_array,
    enumerate_group_entries,
)

# A perfect difference set: every residue modulo 57 is the difference of two of its elements.
MODULUS = 57
DIFFERENCE_COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])

BLOCK_BYTES = 1 << 21

RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_WORD_WITH_SPACE_PATTERN = re.compile(r"\s*+\S+|\s+", re.ASCII)

_IS_SAMPLED_AT_OFFSET = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that puts both in the difference cover.
_COVER_OFFSETS = (_IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None]).argmax(
    2
)


class LongestCommonExtensionIndex:
    """Index for the common prefix length of two distinct suffixes of a non-negative integer sequence.

    Only suffixes sampled by the difference cover are sorted (Burkhardt and Kärkkäinen, 2003). Any two positions
    reach sampled suffixes at a shared offset below ``MODULUS``. The remaining length is a range minimum query
    on the longest common prefix (LCP) array.
    """

    def __init__(self, symbols: np.ndarray):
        n_cycles = len(symbols) // MODULUS + 2
        self.symbols = np.concatenate([symbols, -1 - np.arange(3 * MODULUS)]).astype(
            np.int32
        )
        self.samples = np.add.outer(
            MODULUS * np.arange(n_cycles), DIFFERENCE_COVER
        ).ravel()
        prefix_ranks = self._doubled_names()
        self.ranks = prefix_ranks.pop()
        self.minima = _build_sparse_table(self._between_neighbours(prefix_ranks))

    def __call__(self, positions: np.ndarray, other: np.ndarray) -> np.ndarray:
        offsets = _COVER_OFFSETS[positions % MODULUS, other % MODULUS]
        lengths = self._compared(positions, other, offsets)
        active = np.flatnonzero(lengths == offsets)
        low, high = np.sort(
            [
                self._rank_at(start[active] + offsets[active])
                for start in (positions, other)
            ],
            0,
        )
        level = np.frexp(high - low)[1].astype(np.int64) - 1
        lengths[active] += np.minimum(
            self.minima[level, low], self.minima[level, high - (1 << level)]
        )
        return lengths

    def _doubled_names(self) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling (1, 2, 4, ... cycles) until all ranks are unique."""
        prefixes = sliding_window_view(self.symbols, MODULUS)[self.samples]
        prefix_ranks = [
            np.unique(
                prefixes.view(f"V{prefixes.strides[0]}").ravel(), return_inverse=True
            )[1]
        ]
        n_samples = len(self.samples)
        while prefix_ranks[-1].max() < n_samples - 1:
            shifted = np.minimum(
                np.arange(n_samples) + (len(DIFFERENCE_COVER) << len(prefix_ranks) - 1),
                n_samples - 1,
            )
            prefix_ranks.append(
                np.unique(
                    prefix_ranks[-1] * n_samples + prefix_ranks[-1][shifted],
                    return_inverse=True,
                )[1]
            )
        return prefix_ranks

    def _between_neighbours(self, prefix_ranks: list[np.ndarray]) -> np.ndarray:
        """Compute the LCP of each sampled suffix with its successor in sorted order."""
        order = np.argsort(self.ranks)
        left, right = order[:-1], order[1:]
        for level in reversed(range(len(prefix_ranks))):
            shift = (prefix_ranks[level][left] == prefix_ranks[level][right]) * (
                len(DIFFERENCE_COVER) << level
            )
            left, right = left + shift, right + shift
        tail_lengths = self._compared(
            self.samples[left], self.samples[right], np.full(len(left), MODULUS)
        )
        return self.samples[left] - self.samples[order[:-1]] + tail_lengths

    def _compared(
        self, positions: np.ndarray, other: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        step = 0
        while len(active):
            active = active[
                (step < max_lengths[active])
                & (
                    self.symbols[positions[active] + step]
                    == self.symbols[other[active] + step]
                )
            ]
            step += 1
            lengths[active] = step
        return lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[
            positions // MODULUS * len(DIFFERENCE_COVER)
            + np.searchsorted(DIFFERENCE_COVER, positions % MODULUS)
        ]


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table, where row k holds the minimum of the 2^k values starting at each index."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


def find_runs(
    symbols: np.ndarray,
    doc_starts: np.ndarray,
    doc_lengths: np.ndarray,
    repeats: int,
    shortest: int,
) -> np.ndarray:
    """Return all runs as rows (start, stop, period), sorted by start and period.

    Texts must be separated by unique sentinel symbols. In a run, at least ``min_match`` consecutive symbols equal
    the symbol one period later, so a grid of anchors spaced ``min_match`` apart cannot miss it. The total number
    of anchors over all periods is a harmonic sum.
    """
    lce = LongestCommonExtensionIndex(symbols)
    candidates = [np.empty((4, 0), np.int64)]
    for level in range(int(doc_lengths.max() // repeats).bit_length()):
        doc_indices, period = enumerate_group_entries(
            np.clip(doc_lengths // repeats + 1 - (1 << level), 0, 1 << level)
        )
        period += 1 << level
        min_match = np.maximum(shortest, repeats * period) - period
        grid, step = enumerate_group_entries(
            (doc_lengths[doc_indices] - period) // min_match
        )
        anchor = doc_starts[doc_indices][grid] + (step + 1) * min_match[grid] - 1
        is_match = symbols[anchor] == symbols[anchor + period[grid]]
        anchor, grid = anchor[is_match], grid[is_match]
        doc_start = doc_starts[doc_indices[grid]]
        period = period[grid]
        min_match = min_match[grid]
        end = anchor + lce(anchor, anchor + period)
        # Emit each matching span only from its last anchor to avoid duplicates.
        should_emit = (end - anchor <= min_match) & (
            lce(end - min_match, end - min_match + period) >= min_match
        )
        candidates.append(
            np.stack([doc_start, end - min_match, end, period])[:, should_emit]
        )

    min_start, start, end, period = np.hstack(candidates)
    while len(active := np.flatnonzero(min_start < start)):
        middle = (min_start[active] + start[active]) // 2
        in_run = lce(middle, middle + period[active]) >= end[active] - middle
        start[active[in_run]], min_start[active[~in_run]] = (
            middle[in_run],
            middle[~in_run] + 1,
        )

    # Deduplicate spans, since multiples of a run's period yield the same span (Fine and Wilf, 1965).
    runs = np.stack([start, end + period, period])[:, np.lexsort([period, start])]
    return runs[
        :, np.sort(np.unique(runs[0] * len(symbols) + runs[1], return_index=True)[1])
    ]


def collapse(
    batches: Iterator[pa.RecordBatch], repeats: int, shortest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs in each ``doc_id, text`` row, and its text with each run truncated to its first period."""
    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        words = TokenizedTexts(block["text"])
        doc_indices = np.repeat(np.arange(len(block)), words.lengths)
        positions = np.arange(len(doc_indices)) + doc_indices
        doc_starts = np.cumsum(words.lengths + 1) - words.lengths - 1
        symbols = len(words.distinct) + np.arange(
            len(doc_indices) + len(block), dtype=np.int32
        )
        symbols[positions] = words.codes

        start, stop, period = find_runs(
            symbols, doc_starts, words.lengths, repeats, shortest
        )
        start_counts, stop_counts = (
            np.bincount(bounds, minlength=len(symbols))
            for bounds in (start + period, stop)
        )
        coverage = np.cumsum(start_counts - stop_counts)
        keep_mask = coverage[positions] == 0
        run_docs = np.searchsorted(doc_starts, start, "right") - 1
        runs = pa.StructArray.from_arrays(
            [start - doc_starts[run_docs], stop - start, period],
            ["start", "length", "period"],
        )
        retained_words = to_list_array(
            np.bincount(doc_indices[keep_mask], minlength=len(block)),
            words.distinct.take(words.codes[keep_mask]),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.lengths,
                "runs": to_list_array(
                    np.bincount(run_docs, minlength=len(block)), runs
                ),
                "text": pc.binary_join(
                    retained_words, pa.scalar(" ", words.distinct.type)
                ),
            }
        )


def make_repeat_remover(repeats: int, shortest: int) -> Callable:
    """Return a function that truncates runs to their first period. Only texts with runs become Python strings."""

    def remove_repeats(texts):
        batch = pa.record_batch(
            {"doc_id": np.arange(len(texts)), "text": texts.fill_null("")}
        )
        runs_by_doc = [
            runs
            for block in collapse([batch], repeats, shortest)
            for runs in block["runs"].to_pylist()
        ]
        cleaned = [
            _remove_repeats(texts[i].as_py(), runs)
            for i, runs in enumerate(runs_by_doc)
            if runs
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, runs_by_doc), pa.bool_()),
            pa.array(cleaned, texts.type),
        )

    return remove_repeats


def _remove_repeats(text: str, runs: list[dict]) -> str:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))
