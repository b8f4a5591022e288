"""Queries that run each corpus operator with its production settings, given a session and an input folder.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding),
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackbed.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    max_entropy,
    periodic_runs,
    perplexity,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
    whitening,
)
from trackbed.llm.corpus import covered_length_expr, literal_table
from trackbed.runtime import stage_join_side

TOKENIZER_FILE = "word_bpe_49k.json"

TOKEN_DIGESTS = (
    "bigint(size(token_ids)) AS n_tokens",
    "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)

# 20% holdout split for evaluating the toxicity model.
IS_HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, false)"
# 10% holdout split excluded from language model training.
IS_EXCLUDED_FROM_TRAINING = (
    "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 10 = 0, false)"
)

# Curated URL allow/block rules as (host, path, verdict).
URL_LIST = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# The last segment of a page's URL path is its document id.
DOC_ID_FROM_URL = r"try_cast(regexp_extract(url, r'^[^?#]*/(\d+)(?:\.html|/)?(?:[?#]|$)', 1) AS bigint)"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode each text with the production tokenizer, returning ``token_ids`` and ``decoded``."""
    return bpe.round_trip(docs, bpe.load_tokenizer(TOKENIZER_FILE))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout split."""
    return toxicity.train(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(f"NOT {IS_HELD_OUT}"),
    )


def quality_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes its language's quality checks."""
    return quality_rules.evaluate_quality(read(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its component, linking at Hamming distance <= 2."""
    components = simhash.find_near_duplicates(read(spark, folder, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line passages from each document and count the removed lines."""
    return line_dedup.deduplicate_lines(read(spark, folder, "documents")).drop("spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from document labels."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    labelled_urls = pages.selectExpr("url", f"{DOC_ID_FROM_URL} AS doc_id").join(
        labels, "doc_id"
    )
    curated_rules = literal_table(spark, URL_LIST, "host", "path", "verdict")
    return url_filter.classify_urls(
        pages, curated_rules, url_filter.mine_rules(labelled_urls)
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's coverage by repeated 200-byte substrings and a digest of the remaining bytes."""
    return substring_dedup.remove_repeated_substrings(
        read(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{covered_length_expr('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, flagged sentences and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "sentences"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return round_trip(read(spark, folder, "documents")).selectExpr(
        "doc_id", *TOKEN_DIGESTS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched items and their positions."""
    return decontamination.find_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the well-known licences each document declares and report their most restrictive terms."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score out-of-fold perplexity, training on documents labelled good. The worst 10% per language are not kept."""
    docs = read(spark, folder, "documents")
    high_quality_ids = stage_join_side(
        read(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    return perplexity.evaluate_perplexity_out_of_fold(
        docs, docs.join(high_quality_ids, "doc_id", "semi")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each valid embedding onto the table's top 32 principal components, scaled to unit variance."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors, whitening.fit(vectors)).drop("embedding")


def collapsed_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's runs of a phrase repeated four or more times, and its text with each run collapsed."""
    return periodic_runs.collapse_runs(read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score log10 probability per document under a maximum-entropy model (90% training split) and a unigram baseline."""
    docs = read(spark, folder, "documents")
    model = max_entropy.train(docs.filter(f"NOT {IS_EXCLUDED_FROM_TRAINING}"))
    return max_entropy.score_texts(docs, model).selectExpr(
        "doc_id",
        f"{IS_EXCLUDED_FROM_TRAINING} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )
