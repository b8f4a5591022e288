"""Test that the Bloom filter has no false negatives, few false positives and a bounded size."""

import pytest

from trackbed.llm.bloom import FILTER_WORDS, apply_bloom_filter


def count_bloom_hits(session, n_members):
    df = session.range(200_000).selectExpr("id AS word", "-id AS bits")
    filtered_df = apply_bloom_filter(
        df, df.filter(f"word < {n_members}"), "word", n_members
    )
    assert filtered_df.columns == df.columns
    return filtered_df.selectExpr(
        f"count_if(word < {n_members})", f"count_if(word >= {n_members})"
    ).first()


@pytest.mark.parametrize("members", [0, 1, 16_383, 20_000])
def test_no_false_negatives_and_false_positive_rate_below_one_percent(spark, members):
    true_positives, false_positives = count_bloom_hits(spark, members)
    assert true_positives == members and false_positives < 1800


def test_size_capped_filter_has_more_false_positives_but_no_false_negatives(spark):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS.setting, "100")
    true_positives, false_positives = count_bloom_hits(session, 20_000)
    assert true_positives == 20_000 and false_positives > 100_000


def test_keeps_null_and_duplicate_keys(spark):
    df = spark.createDataFrame([(None,), (1,), (1,), (2,)], "key bigint")
    filtered_df = apply_bloom_filter(df, df.filter("NOT key <=> 2"), "key", 3)
    assert [row.key for row in filtered_df.orderBy("key").collect()] == [None, 1, 1]
