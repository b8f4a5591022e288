"""Exact substring deduplication (Lee et al., 2022) using a distributed sparse suffix array.

Storing one suffix per byte would inflate the corpus tenfold or more, so suffixes are sampled losslessly:

1. Winnowing (Schleimer et al., 2003) assigns every substring a content-defined anchor.
   An anchor that occurs only once in the corpus cannot be part of a repeated substring.
2. For each remaining anchor, the surrounding context that covers its substrings is extracted. The
   contexts are shuffled by anchor to form the buckets of the suffix array.
3. Each task merge-sorts the suffixes in its buckets. Comparisons find the longest common extension by
   binary search over polynomial prefix hashes, and the sorted order is then verified byte by byte.

Buckets that are too large for one task are salted. The distinct contexts of each sub-bucket then go
through another pass with longer anchors to find duplicates across sub-buckets. Hash collisions can
add work, but never change the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import with_pushdown_barrier
from trackbed.llm.corpus import merge_spans, texts
from trackbed.llm.kernels import suffixes as kernels
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import Limit, stage, stage_with_metrics, union_all

# Target number of contexts sorted together for one anchor. Larger buckets are salted.
BUCKET_PIECES = Limit("spark.trackbed.llm.bucketPieces", 2048)
# Number of substring start positions per row. Longer texts are split into overlapping chunks.
CHUNK_BYTES = Limit("spark.trackbed.llm.chunkBytes", 16_384)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Occurrences may overlap or share a document, but never cross document boundaries. All occurrences are removed,
    and duplicate rows count as separate occurrences. Null text is treated as empty, and a null id like any other.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end-exclusive byte offsets), the ``kept``
    bytes and their decoded ``text`` for each row. Partially removed characters are replaced with U+FFFD.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    doc_bytes = texts(docs).selectExpr("doc AS owner", "cast(text AS binary) AS bytes")
    spans = _find_repeated_spans(_split_into_chunks(doc_bytes, min_bytes), min_bytes)
    docs_with_spans = doc_bytes.join(
        merge_spans(spans, "owner").hint("merge"), "owner", "left"
    ).selectExpr(
        "owner.id AS doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "bytes",
    )
    starts = "concat(array(0), spans.stop)"
    stops = "concat(spans.start, array(n_bytes))"
    retained_segments = f"zip_with({starts}, {stops}, (start, stop) -> string(substring(bytes, start + 1, stop - start)))"
    deduplicated = docs_with_spans.selectExpr(
        "*",
        with_pushdown_barrier(f"binary(array_join({retained_segments}, '')) AS kept"),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "spans",
        "kept",
        "make_valid_utf8(cast(kept AS string)) AS text",
    )


def _split_into_chunks(doc_bytes: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into ``owner, offset, bytes`` chunks, with each ``min_bytes`` window contained in exactly one."""
    stride = CHUNK_BYTES.of(doc_bytes)
    chunk_expr = f"struct(at AS offset, substring(bytes, at + 1, {stride + min_bytes - 1}) AS bytes)"
    return doc_bytes.filter(f"length(bytes) >= {min_bytes}").selectExpr(
        "owner",
        f"inline(transform(sequence(0, length(bytes) - {min_bytes}, {stride}), at -> {chunk_expr}))",
    )


def _find_repeated_spans(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``owner, start, stop`` spans that cover the repeated substrings."""
    schema = f"owner {chunks.schema['owner'].dataType.simpleString()}, start bigint, stop bigint, bytes binary"
    spans, anchor_slack = [], min_bytes * 2 // 3
    for hash_base in count(kernels.HASH_BASE, 2):
        # Materialize to release the text shuffle files before the contexts are shuffled.
        contexts = stage(
            _extract_anchor_contexts(
                chunks,
                partial(kernels.winnow, min_bytes, min_bytes - anchor_slack, hash_base),
            )
        )
        buckets = contexts.repartition("bucket").sortWithinPartitions("bucket")
        results = buckets.mapInArrow(
            partial(kernels.search_buckets, min_bytes, hash_base), schema
        )
        results, metrics = stage_with_metrics(results, unfinished="count(bytes)")
        spans.append(results.filter("bytes IS NULL"))
        if not metrics.unfinished:
            return union_all(spans)
        chunks = results.filter("bytes IS NOT NULL").selectExpr(
            "owner", "start AS offset", "bytes"
        )
        anchor_slack = anchor_slack // 8


def _extract_anchor_contexts(chunks: DataFrame, winnow: Callable) -> DataFrame:
    """Extract the context around each anchor that occurs more than once, with its ``bucket`` and ``salted`` flag."""
    chunks = chunks.selectExpr("*", "xxhash64(owner, offset) AS chunk")
    anchors = stage(
        chunks.select("chunk", "bytes").mapInArrow(winnow, kernels.ANCHOR_SCHEMA)
    )
    repeated_anchors = GroupLookup(
        anchors.groupBy("anchor").agg(expr("count(1) AS size")).filter("size > 1"),
        ["anchor"],
    )
    n_salts_expr = f"ceil(size / {max(2, BUCKET_PIECES.of(chunks))})"
    bucket_fields = f"anchor ^ pmod(hash(chunk, start), {n_salts_expr}) AS bucket, {n_salts_expr} > 1 AS salted"
    context_ranges = repeated_anchors.shuffle_join(anchors, salt="chunk").groupBy(
        "chunk"
    )
    context_ranges = stage(
        context_ranges.agg(
            expr(f"collect_set(struct(start, stop, lead, {bucket_fields})) AS cuts")
        )
    )
    context_expr = "substring(bytes, start + 1, stop - start) AS bytes"
    return (
        chunks.join(context_ranges.hint("merge"), "chunk")
        .selectExpr("owner", "offset", "bytes", "inline(cuts)")
        .selectExpr(
            "owner",
            "offset + start AS offset",
            context_expr,
            "lead",
            "bucket",
            "salted",
        )
    )
