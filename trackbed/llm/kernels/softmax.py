"""Per-block tokenization, feature hashing and two-level hierarchical softmax for a maximum-entropy model.

Each word maps to a leaf, identified by a class and a weight column within that class. The most frequent words
have dedicated leaves. All others share the remaining half of the leaves, bucketed into families by a hash of
their first two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackbed.llm.kernels.batches import (
    rebatch_by_bytes,
    flatten_binary,
    compress_arrays,
    unpack,
)
from trackbed.llm.kernels.words import (
    TokenizedTexts,
    to_list_array,
    lookup_sorted,
    enumerate_group_entries,
)

# End-of-text token, also used to pad the context before the start of a text.
END = 0
# Additive smoothing constant applied to every word count.
PSEUDO_COUNT = 0.1
# Lookback offsets of each feature's context words: bigram, trigram and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

BLOCK_BYTES = 1 << 20
# Keep token batches small enough for their probabilities to fit in the CPU cache.
BATCH_TOKENS = 2048
# Fixed-point scale for gradients, so that the model does not depend on summation order.
UNITS_PER_TOKEN = 1 << 10
# Number of weights per shuffled gradient slice.
SLICE_WEIGHTS = 1 << 15

WORD_COUNTS_SCHEMA = "word bigint, family int, n bigint"
GRADIENT_SCHEMA = "slice int, task int, counts binary"
SCORED_BLOCK_SCHEMA = """
    docs array<struct<doc_id: bigint, n_tokens: bigint, n_listed: bigint, log_counts: double, log_leaves: double>>,
    unlisted array<struct<word: bigint, owners: array<int>>>"""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """A tokenized block. ``codes`` indexes the word ``hashes`` and ``families``; ``owners`` maps tokens to texts."""

    def __init__(self, texts: pa.Array, n_families: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        data, offsets = flatten_binary(words.distinct)
        prefixes = (
            data[offsets[:-1]].astype(np.uint64) << 8
            | data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        )
        self.hashes = np.append(words.hashes(), END)
        self.families = np.append(_hash_to_bucket(_mix_hashes(prefixes), n_families), 0)
        self.sizes = words.lengths + 1
        self.owners, self.places = enumerate_group_entries(self.sizes)
        self.codes = np.full(len(self.owners), len(words.distinct))
        self.codes[self.places < words.lengths[self.owners]] = words.codes

    def leaves(self, vocab: SimpleNamespace) -> np.ndarray:
        shared_leaves = vocab.masses.size - vocab.n_families + self.families
        return lookup_sorted(
            vocab.own_words, vocab.own_leaves, self.hashes, shared_leaves
        )[self.codes]

    def contexts(self) -> np.ndarray:
        """Hash the context words for each feature template and token."""
        token_hashes = self.hashes.view(np.uint64)[self.codes]
        lagged = {
            lag: np.where(self.places < lag, END, np.roll(token_hashes, lag))
            for lag in set().union(*FEATURE_TEMPLATES)
        }
        contexts = np.empty((len(FEATURE_TEMPLATES), len(token_hashes)), np.uint64)
        for template_id, lags in enumerate(FEATURE_TEMPLATES):
            contexts[template_id] = template_id
            for lag in lags:
                contexts[template_id] = _mix_hashes(contexts[template_id] + lagged[lag])
        return contexts


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _iter_softmax_levels(
    tokens: Tokens, leaves: np.ndarray, masses: np.ndarray, weights: np.ndarray
) -> Iterator[SimpleNamespace]:
    """Yield the softmax over classes, then over columns within the class, for each batch of tokens.

    Each level holds its weight ``rows``, predicted probabilities (``chances``) and targets (``outcomes``). All
    words in a leaf share its context weights, so the normaliser only needs the leaf's total mass.
    """
    contexts = tokens.contexts()
    priors = masses.astype(np.float32)
    class_hashes = _mix_hashes(np.arange(1, len(masses) + 1, dtype=np.uint64))
    for start in range(0, len(leaves), BATCH_TOKENS):
        batch = slice(start, start + BATCH_TOKENS)
        classes, columns = np.divmod(leaves[batch], len(masses))
        for hashes, prior, targets in (
            (contexts[:, batch], priors.sum(1), classes),
            (
                contexts[:, batch] + class_hashes[classes],
                priors.take(classes, 0),
                columns,
            ),
        ):
            rows = _hash_to_bucket(hashes, len(weights))
            probs = weights.take(rows, 0, mode="clip").sum(0)
            np.exp(probs, out=probs)
            probs *= prior
            probs /= np.einsum("ij->i", probs)[:, None]
            yield SimpleNamespace(
                batch=batch, rows=rows, chances=probs, outcomes=targets
            )


def count_words(
    batches: Iterator[pa.RecordBatch], n_families: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each block of texts, including the end-of-text token."""
    for block in rebatch_by_bytes(batches, "text", 4 * BLOCK_BYTES):
        tokens = Tokens(block["text"], n_families)
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {
                "word": tokens.hashes,
                "family": tokens.families.astype(np.int32),
                "n": counts,
            }
        )


def compute_gradients(
    batches: Iterator[pa.RecordBatch],
    task: int,
    vocab: SimpleNamespace,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Accumulate a task's observed and expected feature counts per weight. The gradient is their difference."""
    counts = np.zeros((2, weights.size), np.uint32)
    upper_bound = 0
    width = weights.shape[1]
    # The uint64 view lets one addition update two adjacent uint32 counters.
    observed = counts[0]
    expected = counts[1].view(np.uint64)
    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        tokens = Tokens(block["text"], vocab.n_families)
        for level in _iter_softmax_levels(
            tokens, tokens.leaves(vocab), vocab.masses, weights
        ):
            max_increment = UNITS_PER_TOKEN * level.rows.size
            if (
                upper_bound + max_increment >= 1 << 32
                and (upper_bound := int(counts.max())) >= 1 << 31
            ):
                yield from _iter_gradient_slices(task, counts)
                counts[:], upper_bound = 0, 0
            upper_bound += max_increment
            np.add.at(
                observed, (level.rows * width + level.outcomes).ravel(), np.uint32(1)
            )
            packed_probs = (
                np.rint(UNITS_PER_TOKEN * level.chances)
                .astype(np.int32)
                .view(np.uint64)
                .T.copy()
            )
            for row_offsets in level.rows * (width // 2):
                for pair_index, increments in enumerate(packed_probs):
                    np.add.at(expected[pair_index:], row_offsets, increments)
    yield from _iter_gradient_slices(task, counts)


def _iter_gradient_slices(task: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for slice_id, start in enumerate(range(0, counts.shape[1], SLICE_WEIGHTS)):
        if (slice_counts := counts[:, start : start + SLICE_WEIGHTS]).any():
            yield _serialize_gradient_slice(slice_id, task, slice_counts)


def add_gradients(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the gradients for one weight slice across a group of tasks."""
    total = sum(
        np.stack(unpack(counts.as_py()))
        for batch in batches
        for counts in batch["counts"]
    )
    yield _serialize_gradient_slice(key[0].as_py(), key[1].as_py(), total)


def _serialize_gradient_slice(
    number: int, task: int, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": np.int32([number]),
            "task": np.int32([task]),
            "counts": [compress_arrays(*counts)],
        }
    )


def score_blocks(
    batches: Iterator[pa.RecordBatch], vocab: SimpleNamespace, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Score ``doc_id, text`` rows, treating out-of-vocabulary (OOV) words as unseen. Yields one row per block.

    ``log_counts`` sums log10 of the smoothed counts, and ``log_leaves`` sums log10(leaf probability / leaf mass).
    ``unlisted`` holds each OOV word once, with an index into ``docs`` for each occurrence.
    """
    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        tokens = Tokens(block["text"], vocab.n_families)
        leaves = tokens.leaves(vocab)
        word_counts = lookup_sorted(vocab.words, vocab.counts, tokens.hashes, 0)
        leaf_ratios = 1 / vocab.masses.ravel()[leaves]
        counts = word_counts[tokens.codes]
        for level in _iter_softmax_levels(tokens, leaves, vocab.masses, weights):
            leaf_ratios[level.batch] *= level.chances[
                np.arange(len(level.outcomes)), level.outcomes
            ]
        docs = {
            "doc_id": block["doc_id"],
            "n_tokens": tokens.sizes,
            "n_listed": np.bincount(tokens.owners[counts > 0], minlength=len(block)),
            "log_counts": np.bincount(
                tokens.owners, np.log10(word_counts + PSEUDO_COUNT)[tokens.codes]
            ),
            "log_leaves": np.bincount(tokens.owners, np.log10(leaf_ratios)),
        }
        codes, doc_indices = np.divmod(
            np.sort((tokens.codes * len(block) + tokens.owners)[counts == 0]),
            len(block),
        )
        codes, oov_counts = np.unique(codes, return_counts=True)
        oov_words = {
            "word": tokens.hashes[codes],
            "owners": to_list_array(oov_counts, doc_indices.astype(np.int32)),
        }
        struct_arrays = (
            pa.record_batch(columns).to_struct_array() for columns in (docs, oov_words)
        )
        yield pa.record_batch(
            [to_list_array([len(array)], array) for array in struct_arrays],
            ["docs", "unlisted"],
        )
