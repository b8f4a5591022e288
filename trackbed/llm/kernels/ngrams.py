"""Kernels for counting and scoring trigrams, one text block or language model shard at a time.

An in-vocabulary word's ID is its small, positive rank. An out-of-vocabulary (OOV) word's ID is its negative
63-bit hash. N-grams are stored as columns of an ID array: trigram u v w has rows (v, u, w) and bigram v w has
rows (v, w). Dropping the last row therefore gives the context, and sorting groups by the middle word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext

from trackbed.llm.kernels.batches import (
    rebatch_by_bytes,
    compress_arrays,
    find_run_boundaries,
    unpack,
)
from trackbed.llm.kernels.words import TokenizedTexts, lookup_sorted

HASHED, BOUNDARY, FIRST_WORD = 0, 1, 2
# Within a shard, an n-gram's key is its context index followed by this many bits for its last word's local ID.
BITS = 32

# Block kinds and their shapes as (ID rows, value rows). A context's values are the total count of its n-grams
# and the number of n-grams with a count of 1, 2 and 3 or more.
UNIGRAMS, BIGRAMS, TRIGRAMS, CONTEXTS = 1, 2, 3, 4
NGRAM_SHAPES = {UNIGRAMS: (1, 1), BIGRAMS: (2, 1), TRIGRAMS: (3, 1), CONTEXTS: (2, 4)}

BLOCK_BYTES = 3 << 20
# Fixed-point scale for surprisal, so that totals do not depend on summation order.
UNITS_PER_NAT = 1 << 20

HISTOGRAM_SCHEMA = "topic string, value bigint, n bigint"
COUNT_BLOCK_SCHEMA = "shard bigint, kind bigint, content binary"
REQUEST_BLOCK_SCHEMA = "shard bigint, origin bigint, docs binary, content binary"
RESPONSE_BLOCK_SCHEMA = "origin bigint, docs binary, sums binary"


class NgramCounts(NamedTuple):
    """Parallel arrays of word IDs and values, with one column per n-gram."""

    grams: np.ndarray
    values: np.ndarray

    def pick(self, selector: np.ndarray) -> NgramCounts:
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return NgramCounts(self.grams.take(indices, 1), self.values.take(indices, 1))

    def sorted(self) -> NgramCounts:
        hashes, hash_indices = np.unique(
            self.grams[self.grams < 0], return_inverse=True
        )
        compact_ids = self.grams + len(hashes)
        compact_ids[self.grams < 0] = hash_indices
        bits = int(compact_ids.max(initial=0)).bit_length()
        if bits * len(compact_ids) > 63:
            return self.pick(np.lexsort(compact_ids[::-1]))
        return self.pick(
            np.argsort(sum(ids << bits * i for i, ids in enumerate(compact_ids[::-1])))
        )

    def merged(self) -> NgramCounts:
        """Merge duplicate n-grams by summing their values. The n-grams must be sorted."""
        is_new_group = (self.grams[:, 1:] != self.grams[:, :-1]).any(0)
        group_starts = np.flatnonzero(
            np.concatenate([[self.grams.size > 0], is_new_group])
        )
        return NgramCounts(
            self.grams.take(group_starts, 1),
            np.add.reduceat(self.values, group_starts, 1),
        )

    def contexts(self) -> NgramCounts:
        """Aggregate count statistics by context. The n-grams must be sorted."""
        (counts,) = self.values
        return NgramCounts(
            self.grams[:-1], np.stack([counts, counts == 1, counts == 2, counts > 2])
        ).merged()

    def continuations(self) -> NgramCounts:
        """Count the distinct words that precede each bigram. The trigrams must be deduplicated."""
        return NgramCounts(self.grams[::2], np.ones_like(self.values)).sorted().merged()

    def packed(self) -> bytes:
        return compress_arrays(
            *np.maximum(self.grams, HASHED),
            *(ids[ids < 0] for ids in self.grams),
            *self.values,
        )


def _deserialize_counts(content: bytes, kind: int) -> NgramCounts:
    arrays = unpack(content)
    width = NGRAM_SHAPES[kind][0]
    grams = np.stack(arrays[:width])
    grams[grams == HASHED] = np.concatenate(arrays[width : 2 * width])
    return NgramCounts(grams, np.stack(arrays[2 * width :]))


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    return NgramCounts(*map(np.hstack, zip(*partial_counts))).sorted().merged()


def _blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, NgramCounts]]:
    for batch in batches:
        for shard, kind, content in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["content"]
        ):
            yield shard, kind, _deserialize_counts(content.as_py(), kind)


def _sum_count_batches(batches: Iterator[pa.RecordBatch]) -> NgramCounts:
    """Sum count blocks incrementally, so that memory scales with the number of distinct n-grams."""
    acc = []
    for batch in rebatch_by_bytes(batches, "content", BLOCK_BYTES):
        acc = [_merge_counts([*acc, *(counts for *_, counts in _blocks([batch]))])]
    return acc[0]


def _iter_group_indices(labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each label's entries, preserving input order within each group."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    return (
        order[start:stop]
        for start, stop in pairwise(find_run_boundaries(labels[order]))
    )


def _partition_counts(
    counts: NgramCounts, kind: int, shards: np.ndarray
) -> Iterator[pa.RecordBatch]:
    blocks = [
        {"shard": shards[idx[0]], "kind": kind, "content": counts.pick(idx).packed()}
        for idx in _iter_group_indices(shards)
    ]
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


class ShardLayout(NamedTuple):
    """Sharding scheme: the sorted vocabulary ``hashes``, their ``ranks`` and each rank's shard grid side length."""

    hashes: np.ndarray
    ranks: np.ndarray
    sides: np.ndarray
    n_shards: int

    def side(self, middle: np.ndarray) -> np.ndarray:
        return self.sides[np.maximum(middle, HASHED)]

    def shards(
        self,
        middle: np.ndarray,
        first: np.ndarray | int = 0,
        last: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return shard IDs in the middle word's square grid: ``first`` selects the row and ``last`` the column."""
        side = self.side(middle)
        offset = (middle.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 24).view(
            np.int64
        )
        return (offset + first % side * side + last % side) % self.n_shards

    def trigrams(self, words: TokenizedTexts) -> NgramCounts:
        """Extract the trigram ending at each word and at the end of each non-empty text, with its text index."""
        hashes = words.hashes()
        nonempty_docs = np.flatnonzero(words.lengths)
        ids = lookup_sorted(
            self.hashes, self.ranks, hashes, hashes | np.iinfo(np.int64).min
        )[words.codes]
        lengths = words.lengths[nonempty_docs]
        doc_indices = np.arange(len(nonempty_docs))
        padded = np.full(len(ids) + 3 * len(nonempty_docs), BOUNDARY, np.int64)
        padded[np.arange(len(ids)) + 3 * np.repeat(doc_indices, lengths) + 2] = ids
        trigram_docs = np.repeat(doc_indices, lengths + 1)
        pos = np.arange(len(trigram_docs)) + 2 * trigram_docs
        return NgramCounts(
            np.stack([padded[pos + 1], padded[pos], padded[pos + 2]]),
            nonempty_docs[trigram_docs][None],
        )

    def unsplit(self, counts: NgramCounts) -> NgramCounts:
        """Return the n-grams whose middle word maps to a single shard."""
        return counts.pick(self.side(counts.grams[0]) == 1)


def layout_from_fields(broadcast_fields: Broadcast) -> ShardLayout:
    """Rebuild a layout from its broadcast fields. Unpickling the class would require this package on the executors."""
    return ShardLayout(**vars(broadcast_fields.value))


class NgramOrder:
    """One order of an interpolated model, built from sorted n-grams and contexts encoded as shard-local IDs."""

    def __init__(
        self, counts: NgramCounts, contexts: NgramCounts, discounts: np.ndarray
    ):
        self.contexts = self._keys(contexts.grams)
        self.numbers = np.arange(contexts.grams.shape[1])
        idx, (freqs,), totals = (
            self._context_numbers(counts.grams),
            counts.values,
            contexts.values[0],
        )
        self.keys = idx << BITS | counts.grams[-1]
        self.shares = (freqs - discounts[np.minimum(freqs, 3)]) / totals[idx]
        # Backoff weights. The last entry is for unseen contexts, which use the lower-order probability unchanged.
        self.given = np.append(
            (discounts[1:, None] * contexts.values[1:]).sum(0) / totals, 1
        )

    def probability(
        self, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        idx = self._context_numbers(grams)
        return (
            lookup_sorted(self.keys, self.shares, idx << BITS | grams[-1], 0)
            + self.given[idx] * lower_order_probs
        )

    def _context_numbers(self, grams: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.contexts, self.numbers, self._keys(grams[:-1]), -1)

    @staticmethod
    def _keys(grams: np.ndarray) -> np.ndarray:
        return grams[0] << BITS | grams[-1]


class ModelShard:
    """One shard of the language model, which scores its trigrams using the n-gram counts of each kind."""

    def __init__(
        self,
        counts_by_kind: dict[int, NgramCounts],
        layout: ShardLayout,
        smoothing: SimpleNamespace,
    ):
        self.hashes = np.unique(
            np.concatenate([grams[grams < 0] for grams, _ in counts_by_kind.values()])
        )
        self.hash_numbers = np.arange(len(self.hashes))

        continuations = np.concatenate(
            [np.zeros(len(self.hashes), np.int64), smoothing.continuations]
        )
        continuations[self._numbered(counts_by_kind[UNIGRAMS].grams)] = counts_by_kind[
            UNIGRAMS
        ].values
        discounted = (
            continuations - smoothing.discounts[UNIGRAMS][np.minimum(continuations, 3)]
        )
        self.unigrams = discounted / max(smoothing.n_bigrams, 1) + smoothing.unseen

        def build_order(kind: int, *tables: NgramCounts) -> NgramOrder:
            reindexed = (
                NgramCounts(self._numbered(grams), values) for grams, values in tables
            )
            return NgramOrder(*reindexed, smoothing.discounts[kind])

        unsplit = layout.unsplit(counts_by_kind[TRIGRAMS])
        bigrams = unsplit.continuations()
        self.bigrams = build_order(
            BIGRAMS,
            _merge_counts([bigrams, counts_by_kind[BIGRAMS]]),
            _merge_counts([bigrams.contexts(), smoothing.split]),
        )
        self.trigrams = build_order(
            TRIGRAMS,
            counts_by_kind[TRIGRAMS],
            _merge_counts([unsplit.contexts(), counts_by_kind[CONTEXTS]]),
        )

    def surprisals(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's surprisal in nats, deferring an OOV word's unigram factor to the next trigram.

        If an OOV last word is missing from the shard, no n-gram here ends in it, so the factor always cancels out.
        """
        local_ids = self._numbered(trigrams)
        unigram_probs = self.unigrams[local_ids[2]]
        probs = self.trigrams.probability(
            local_ids, self.bigrams.probability(local_ids[::2], unigram_probs)
        )
        oov_factors = np.where(
            trigrams[0] < 0, self.unigrams[local_ids[0]], 1
        ) / np.where(trigrams[2] < 0, unigram_probs, 1)
        return -np.log(probs * oov_factors)

    def _numbered(self, ids: np.ndarray) -> np.ndarray:
        """Map word IDs to compact, order-preserving local IDs. Words missing from the shard get an unused ID."""
        local_ids = np.maximum(ids, HASHED) + len(self.hashes)
        is_oov = ids < 0
        local_ids[is_oov] = lookup_sorted(
            self.hashes, self.hash_numbers, ids[is_oov], HASHED + len(self.hashes)
        )
        return local_ids


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        yield block, TokenizedTexts(pc.utf8_lower(block["text"]))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``word, n`` keyed by word hash. Rows with a null word count the non-empty texts."""
    for _, words in _tokenize_batches(batches):
        yield pa.record_batch({"word": words.hashes(), "n": np.bincount(words.codes)})
        yield pa.record_batch(
            {"word": pa.nulls(1, pa.int64()), "n": [np.count_nonzero(words.lengths)]}
        )


def count_trigrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of partial trigram counts, partitioned by shard."""
    for _, words in _tokenize_batches(batches):
        grams, doc_indices = layout.trigrams(words)
        counts = _merge_counts([NgramCounts(grams, np.ones_like(doc_indices))])
        yield from _partition_counts(counts, TRIGRAMS, layout.shards(*counts.grams))


def count_margins(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram and context counts for trigrams whose middle word is split across shards.

    Bigrams are routed to the first shard of their grid column, and contexts to the first shard of their row.
    """
    for *_, trigrams in _blocks(batches):
        split_trigrams = trigrams.pick(layout.side(trigrams.grams[0]) > 1)
        bigrams = split_trigrams.continuations()
        contexts = split_trigrams.contexts()
        yield from _partition_counts(
            bigrams, BIGRAMS, layout.shards(bigrams.grams[0], last=bigrams.grams[1])
        )
        yield from _partition_counts(contexts, CONTEXTS, layout.shards(*contexts.grams))


def aggregate_count_blocks(
    layout: ShardLayout, shard: int, kind: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's blocks of one kind, replicating bigrams across their grid column and contexts across their row."""
    total = _sum_count_batches(batches)
    if kind == TRIGRAMS:
        yield pa.record_batch(
            {"shard": [shard], "kind": [kind], "content": [total.packed()]}
        )
        return
    sides = layout.side(total.grams[0])
    for i in range(sides.max()):
        replica = total.pick(sides > i)
        middle, other = replica.grams
        yield from _partition_counts(
            replica,
            kind,
            layout.shards(middle, *((i, other) if kind == BIGRAMS else (other, i))),
        )


def _extract_shard_bigrams(
    layout: ShardLayout, shard: int, kind: int, counts: NgramCounts
) -> tuple[NgramCounts, np.ndarray]:
    """Return a block's bigrams and a mask of those for which this shard holds the primary copy."""
    bigrams = layout.unsplit(counts).continuations() if kind == TRIGRAMS else counts
    return bigrams, layout.shards(bigrams.grams[0], last=bigrams.grams[1]) == shard


def count_hashed_ends(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each shard's bigrams that end in an OOV word, and route the counts to that word's home shard."""
    for shard, kind, counts in _blocks(batches):
        bigrams, is_primary = _extract_shard_bigrams(layout, shard, kind, counts)
        last = bigrams.grams[1]
        oov_counts = _merge_counts(
            [
                NgramCounts(
                    np.stack([last, np.full_like(last, shard + 1)]),
                    1 * is_primary[None],
                ).pick(last < 0)
            ]
        )
        yield from _partition_counts(
            oov_counts, BIGRAMS, layout.shards(oov_counts.grams[0])
        )


def share_unigrams(
    home: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each OOV word's continuation count to its home shard and to every shard with a bigram ending in it."""
    (words, requesters), counts = _sum_count_batches(batches)
    totals = NgramCounts(words[None], counts).merged()
    shard = home[0].as_py()
    is_remote = requesters - 1 != shard
    yield from _partition_counts(totals, UNIGRAMS, np.full(totals.grams.size, shard))
    yield from _partition_counts(
        totals.pick(np.searchsorted(totals.grams[0], words[is_remote])),
        UNIGRAMS,
        requesters[is_remote] - 1,
    )


def count_counts(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial histograms of the global statistics needed for smoothing.

    Topics named after a block kind hold counts of counts, capped at 5. ``ends`` counts the bigrams ending in
    each rank, and ``split`` holds the four context statistics of each word that is split across shards.
    """
    for shard, kind, counts in _blocks(batches):
        if kind == UNIGRAMS:
            counts = counts.pick(layout.shards(counts.grams[0]) == shard)
        if kind != BIGRAMS:
            yield _build_histogram_batch(str(kind), np.minimum(counts.values, 5))
        if kind != UNIGRAMS:
            primary_bigrams = NgramCounts.pick(
                *_extract_shard_bigrams(layout, shard, kind, counts)
            )
            yield _build_histogram_batch(
                str(BIGRAMS), np.minimum(primary_bigrams.values, 5)
            )
            yield _build_histogram_batch(
                "ends", np.maximum(primary_bigrams.grams[1], HASHED)
            )
        if kind == BIGRAMS:
            ranks, values = primary_bigrams.contexts()
            yield _build_histogram_batch(
                "split", 4 * ranks + np.arange(4)[:, None], values.ravel()
            )


def count_requests(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the trigrams (``n``) per shard (``value``) in each block of texts."""
    for _, words in _tokenize_batches(batches):
        yield _build_histogram_batch(
            "requests", layout.shards(*layout.trigrams(words).grams)
        )


def _build_histogram_batch(
    topic: str, values: np.ndarray, weights: np.ndarray | None = None
) -> pa.RecordBatch:
    counts = np.bincount(values.ravel(), weights).astype(np.int64)
    bins = np.flatnonzero(counts)
    return pa.record_batch(
        {"topic": pa.repeat(topic, len(bins)), "value": bins, "n": counts[bins]}
    )


def make_requests(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition the trigrams of ``key, text`` rows into scoring requests by shard.

    A request's ``origin`` is its source partition ID, which is stable across task retries and used to group responses.
    """
    partition_id = TaskContext.get().partitionId()
    for block, words in _tokenize_batches(batches):
        trigrams = layout.trigrams(words).sorted()
        doc_keys = block["key"].to_numpy()
        requests = []
        shards = layout.shards(*trigrams.grams)
        for idx in _iter_group_indices(shards):
            grams, doc_indices = trigrams.pick(idx)
            in_shard = np.bincount(doc_indices[0], minlength=len(doc_keys)) > 0
            content = NgramCounts(grams, np.cumsum(in_shard)[doc_indices] - 1).packed()
            requests.append(
                dict(
                    shard=shards[idx[0]],
                    origin=partition_id,
                    docs=doc_keys[in_shard].tobytes(),
                    content=content,
                )
            )
        if requests:
            yield pa.RecordBatch.from_pylist(requests)


def score_requests(
    layout: ShardLayout, smoothing: SimpleNamespace, requests: pa.Table, model: pa.Table
) -> pa.Table:
    """Score one shard's requests. Each response's ``sums`` holds the surprisal and trigram count per document."""
    sums = []
    if len(requests):
        blocks_by_kind = {
            kind: [NgramCounts(*(np.empty((n_rows, 0), np.int64) for n_rows in shape))]
            for kind, shape in NGRAM_SHAPES.items()
        }
        for _, kind, counts in _blocks(model.to_batches()):
            blocks_by_kind[kind].append(counts)
        counts_by_kind = {
            kind: blocks[-1] if len(blocks) < 3 else _merge_counts(blocks)
            for kind, blocks in blocks_by_kind.items()
        }
        shard = ModelShard(counts_by_kind, layout, smoothing)
        for content in requests["content"]:
            trigrams, (doc_indices,) = _deserialize_counts(content.as_py(), TRIGRAMS)
            surprisal = np.bincount(
                doc_indices, np.rint(UNITS_PER_NAT * shard.surprisals(trigrams))
            )
            sums.append(compress_arrays(surprisal, np.bincount(doc_indices)))
    return requests.select(["origin", "docs"]).append_column(
        "sums", pa.array(sums, pa.binary())
    )


def add_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate one source partition's responses into ``surprisal`` and trigram count ``n`` per document ``key``."""
    keys = np.empty(0, np.int64)
    totals = np.empty((2, 0), np.int64)
    for responses in rebatch_by_bytes(batches, "docs", BLOCK_BYTES):
        response_keys = np.frombuffer(b"".join(responses["docs"].to_pylist()), np.int64)
        sums = np.hstack([totals, *map(unpack, responses["sums"].to_pylist())])
        keys, doc_indices = np.unique(
            np.concatenate([keys, response_keys]), return_inverse=True
        )
        totals = np.array(
            [np.bincount(doc_indices, partial_sums) for partial_sums in sums], np.int64
        )
    yield pa.record_batch({"key": keys, "surprisal": totals[0], "n": totals[1]})
