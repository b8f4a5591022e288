"""Training data pipeline: remove toxic, duplicate and benchmark-contaminated text, then tokenize the rest.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve their input columns, including any extra ones. Null text is treated as empty,
long text is never truncated, and empty input produces empty output. Ties, such as duplicate documents or rows,
are broken by lowest id (nulls last): that document is retained and keeps its lines.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackbed.llm import decontamination, line_dedup, queries, simhash, toxicity
from trackbed.runtime import get_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, recompute ``n_chars``, and drop documents that become empty."""
    return line_dedup.drop_repeated_lines(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows share a cluster, as do all null texts and texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the tokens and the decoded text."""
    return queries.round_trip(docs).selectExpr(
        "doc_id", *queries.TOKEN_DIGESTS, "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in a new checkpoint subdirectory."""
    run_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
