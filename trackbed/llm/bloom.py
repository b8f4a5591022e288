"""A pure-SQL Bloom filter that prunes most of a corpus before a join that is too large to broadcast.

All bits for a key fall in one 64-bit word (Putze et al., 2007), so a probe is a single lookup in the broadcast filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.runtime import Limit

# Maximum filter size in 64-bit words (64 MB by default). An overloaded filter has a higher false positive rate.
FILTER_WORDS = Limit("spark.trackbed.llm.filterWords", 1 << 23)

# These settings give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    ``expected_keys`` is an estimate used only to size the filter. Null keys are treated like any other value.
    """
    n_words = min(FILTER_WORDS.of(df), 2 * expected_keys // KEYS_PER_WORD)
    n_blocks = 1 << max(0, (n_words // 64).bit_length() - 1)

    def extract_six_bits(field: int) -> str:
        return f"int(shiftright(_hash, {6 * field}) & 63)"

    mask_expr = " | ".join(
        f"shiftleft(1L, {extract_six_bits(field)})" for field in range(BITS_PER_KEY)
    )
    word_expr = extract_six_bits(BITS_PER_KEY)
    block_expr = f"(shiftright(_hash, {6 * BITS_PER_KEY + 6}) & {n_blocks - 1})"
    hash_expr = f"xxhash64({key}) AS _hash"
    filter_df = (
        keys_df.selectExpr(hash_expr)
        .groupBy(*exprs(f"{block_expr} AS _block", f"{word_expr} AS word"))
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .groupBy("_block")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS bits"))
        .selectExpr(
            "_block",
            "transform(sequence(0, 63), word -> coalesce(bits[word], 0L)) AS _words",
        )
    )
    might_contain = expr(
        f"{block_expr} = _block AND (({mask_expr}) & ~_words[{word_expr}]) = 0"
    )
    return (
        df.selectExpr("*", hash_expr)
        .join(filter_df.hint("broadcast"), might_contain, "semi")
        .drop("_hash")
    )
