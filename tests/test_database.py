"""Tests for table storage: atomic writes, idempotent steps and upserts."""

from pathlib import Path

import pytest

from tests.compare import sorted_rows
from tests.stops import keys_written_by_step
from trackbed import Database
from trackbed.jobs import compaction


@pytest.fixture
def catalogue(database):
    return database["osm_data_index"]


@pytest.fixture
def routes(spark):
    def make_routes_df(id_range, name_expr):
        return spark.range(*id_range, numPartitions=1).selectExpr(
            "id AS relcislo", "NULL AS id", f"{name_expr} AS nazevtrasy"
        )

    return make_routes_df


def names(df):
    return dict(sorted_rows(df, "relcislo", "nazevtrasy"))


def test_missing_table_reads_as_empty_with_declared_schema(catalogue):
    assert not catalogue.exists()
    assert catalogue.read().dtypes == [
        ("relcislo", "bigint"),
        ("id", "string"),
        ("nazevtrasy", "string"),
    ]
    assert catalogue.read().isEmpty()


def test_writes_apply_in_order_and_preserve_history(catalogue, routes):
    catalogue.replace(routes((0, 3), "'a'"), "one")
    catalogue.upsert(routes((2, 4), "'b'"), "two", deleting=routes((0, 1), "''"))
    catalogue.append(routes((0, 1), "'c'"), "three")
    assert catalogue.read().count() == 4
    assert names(catalogue.read()) == {0: "c", 1: "a", 2: "b", 3: "b"}
    assert names(catalogue.read(before="two")) == {0: "a", 1: "a", 2: "a"}
    assert names(catalogue.rows_of("two")) == {2: "b", 3: "b"}
    assert sorted_rows(keys_written_by_step(catalogue, "two"), "relcislo") == [
        (0,),
        (2,),
        (3,),
    ]


def test_replace_is_idempotent_per_step(catalogue, routes):
    catalogue.replace(routes((0, 1), "'a'"), "one")
    catalogue.replace(routes((5, 6), "'b'"), "one")
    assert names(catalogue.read()) == {0: "a"}
    catalogue.replace(routes((5, 6), "'b'"), "two")
    assert names(catalogue.read()) == {5: "b"}


def test_failed_write_preserves_existing_rows_and_can_be_retried(catalogue, routes):
    catalogue.replace(routes((0, 1), "'a'"), "one")
    with pytest.raises(Exception, match="lost"):
        catalogue.upsert(routes((0, 2), "IF(id = 1, raise_error('lost'), 'b')"), "two")
    assert names(catalogue.read()) == {0: "a"}
    catalogue.upsert(routes((0, 2), "'b'"), "two")
    assert names(catalogue.read()) == {0: "b", 1: "b"}
    assert [Path(folder).name for folder in catalogue.stale_folders()] == [
        "000002.upsert.two"
    ]


def test_compacts_accumulated_upserts_into_snapshot(catalogue, routes, monkeypatch):
    monkeypatch.setattr(compaction, "WRITES_PER_CHECK", 2)
    for i in range(3):
        catalogue.upsert(routes((i, 3), f"'{i}'"), f"step{i}")
    compaction.compact_if_needed(catalogue)
    assert names(catalogue.read()) == {0: "0", 1: "1", 2: "2"}
    assert all("snapshot" in file for file in catalogue.read().inputFiles())
    assert names(catalogue.read(before="step2")) == {0: "0", 1: "1", 2: "1"}


def test_compacts_accumulated_appends_into_snapshot(catalogue, routes, monkeypatch):
    monkeypatch.setattr(compaction, "WRITES_PER_CHECK", 2)
    for i in range(3):
        catalogue.append(routes((i, i + 1), "'a'"), f"step{i}")
    compaction.compact_if_needed(catalogue)
    assert names(catalogue.read()) == dict.fromkeys(range(3), "a")
    assert all("snapshot" in file for file in catalogue.read().inputFiles())
    assert names(catalogue.rows_of("step2")) == {2: "a"}


def test_small_upserts_do_not_rewrite_a_large_table(catalogue, routes, monkeypatch):
    monkeypatch.setattr(compaction, "WRITES_PER_CHECK", 1)
    catalogue.replace(routes((0, 50_000), "'a'"), "one")
    catalogue.upsert(routes((7, 8), "'b'"), "two")
    compaction.compact_if_needed(catalogue)
    assert not catalogue.stale_folders()
    assert names(catalogue.read().filter("relcislo IN (6, 7)")) == {6: "a", 7: "b"}


def test_rejects_path_traversal_in_step_name(catalogue, routes):
    with pytest.raises(ValueError, match="step name"):
        catalogue.append(routes((0, 1), "'a'"), "x/../../elsewhere")


def test_linked_tables_are_read_only(odd):
    scratch_db = Database.scratch(odd, link=["osm_ways"])
    assert scratch_db.read("osm_ways").inputFiles() == odd.read("osm_ways").inputFiles()
    with pytest.raises(PermissionError):
        scratch_db["osm_ways"].append(odd.read("osm_ways"), "one")
