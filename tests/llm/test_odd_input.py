"""Test every query and pipeline stage on nulls, duplicates, very long texts, column name collisions and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import explain_plan
from tests.llm.texts import (
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm import queries

NATIVE_QUERIES = [
    queries.quality_divergence,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.license_matches,
]
OTHER_QUERIES = [
    queries.simhash_components,
    queries.repeated_lines,
    queries.repeated_substrings,
    queries.toxicity_scores,
    queries.token_digests,
    queries.perplexity_quality,
    queries.whitened_embeddings,
    queries.collapsed_loops,
    queries.language_model_scores,
]
QUERIES = {query.__name__: query for query in NATIVE_QUERIES + OTHER_QUERIES}
STAGES = dict(corpus_pipeline.STAGES)

ROWS = with_edge_case_rows(
    [TextGenerator(seed).text(size, "\n") for seed, size in enumerate((30, 30, 20_000))]
    + ["x" * 100_000]
)


def internal_column_names():
    """Return the column aliases used in the operators' SQL, plus ``count`` and a name that needs quoting."""
    sources = (
        path.read_text(encoding="utf-8")
        for path in Path(queries.__file__).parent.glob("*.py")
    )
    return {
        name for source in sources for name in re.findall(r" AS ([a-z_]+)\b", source)
    } | {"count", "a b.c"}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    docs_df = make_documents_df(
        spark, [(*row, None if i % 4 == 3 else "xx") for i, row in enumerate(ROWS)]
    )
    tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id AS page_id",
            "if(doc_id % 2 = 0, 'http://' || text || '/1', text) AS url",
        ),
        "labels": docs_df.selectExpr(
            "doc_id",
            "nullif(doc_id % 3, 2) AS quality",
            "nullif(doc_id % 3, 2) AS toxic",
        ),
        "benchmark": docs_df.where("NOT doc_id <=> 2").selectExpr(
            "doc_id AS item_id", "text"
        ),
        "embeddings": docs_df.selectExpr(
            "doc_id AS vec_id", "array(hash(text) % 9, hash(doc_id) % 5) AS embedding"
        ),
    }
    paths = {
        scenario: str(tmp_path_factory.mktemp(scenario))
        for scenario in ("odd", "clashing", "empty")
    }
    for name, df in tables.items():
        extra_columns = (
            lit(column).alias(column)
            for column in sorted(internal_column_names() - set(df.columns))
        )
        for scenario, scenario_df in {
            "odd": df,
            "clashing": df.select("*", *extra_columns),
            "empty": df.limit(0),
        }.items():
            scenario_df.write.parquet(f"{paths[scenario]}/{name}.parquet")
    return paths


@pytest.fixture(scope="module")
def results(spark, folders):
    """Yield a result lookup by query or stage name and scenario. Jobs run concurrently to avoid leaving cores idle."""

    def run(name, folder):
        if name in QUERIES:
            return QUERIES[name](spark, folder).toArrow()
        return STAGES[name](
            spark, queries.read(spark, folder, "documents"), folder
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, scenario): pool.submit(run, name, folders[scenario])
            for name in QUERIES | STAGES
            for scenario in folders
        }
        yield lambda name, scenario: futures[name, scenario].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_result_per_input_row(results, name):
    assert as_multiset(zip(results(name, "odd").column(0).to_pylist())) == as_multiset(
        row[:1] for row in ROWS
    )


@pytest.mark.parametrize("name", QUERIES)
def test_duplicate_rows_get_identical_results(results, name):
    first, second = (
        row for row in results(name, "odd").to_pylist() if next(iter(row.values())) == 0
    )
    assert first == second


@pytest.mark.parametrize("name", QUERIES | STAGES)
def test_extra_columns_do_not_affect_results(results, name):
    expected = results(name, "odd")
    actual = results(name, "clashing").select(expected.column_names)
    assert as_multiset(map(dict.values, actual.to_pylist())) == as_multiset(
        map(dict.values, expected.to_pylist())
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_pass_through_extra_columns(spark, folders, results, name):
    actual = results(name, "clashing")
    assert (
        actual.column_names
        == queries.read(spark, folders["clashing"], "documents").columns
    )
    assert all(
        set(actual[column].to_pylist()) == {column}
        for column in actual.column_names[5:]
    )


@pytest.mark.parametrize("name", QUERIES | STAGES)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    empty = results(name, "empty")
    baseline = results(name, "odd")
    assert (empty.num_rows, empty.column_names, empty.schema.types) == (
        0,
        baseline.column_names,
        baseline.schema.types,
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, folders, monkeypatch, query
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(explain_plan(df)) or original_checkpoint(df),
    )
    plans.append(explain_plan(query(spark, folders["odd"])))
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
