"""Edge-case tests for crossings, way noding, list ranking and biconnected components."""

from itertools import pairwise
from math import dist, nextafter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute.base import group_by, points
from tests.brute.network import find_bridges_and_blocks
from tests.compare import assert_same_rows, sorted_rows
from trackbed import Database
from trackbed.jobs.layers import node_ways
from trackbed.kernels.graphs import rank_links
from trackbed.operators.biconnected import biconnected_components


def test_lattice_crossings_are_exact_and_noding_preserves_geometry(
    spark, table, expected, tmp_path
):
    rng = Random(5)

    def make_lattice_lines(spacing):
        vertices = [
            (14 + spacing * rng.randrange(6), 50 + spacing * rng.randrange(6))
            for _ in range(36)
        ]
        return [vertices[start : start + 4] for start in range(0, 36, 4)]

    diagonal_point = 16.0005, 16.0005
    lines = [
        *make_lattice_lines(2**-12),
        *make_lattice_lines(1e-4),
        None,
        [(15.0, 50.0)] * 2,
        [(16.0, 16.0), (16.001, 16.001)],
    ]
    lines += [
        [
            (diagonal_point[0], nextafter(diagonal_point[1], towards)),
            (16.0, 16.001 + towards / 1e5),
        ]
        for towards in (0, 99)
    ]
    lines += [[diagonal_point, (16.001, 16.0)]]
    ways = table(
        "osm_ways",
        [
            (key, None, None, None, key, None, None, line)
            for key, line in enumerate(lines)
        ],
    )
    database = Database(spark, str(tmp_path), {"osm_ways": ways})
    expected_rows = expected.having(osm_ways=ways.toArrow().to_pylist()).way_crossings()
    assert [(row[2], row[4]) for row in expected_rows if row[0] == 20] == [
        (21, "cross"),
        (23, "touch"),
    ]
    assert {row[4] for row in expected_rows} == {"cross", "touch", "overlap"}
    assert_same_rows(node_ways(database, "one").toArrow(), expected_rows)

    pieces = group_by(
        database.read("way_pieces").orderBy("piece_no").toArrow().to_pylist(),
        lambda row: row["maxspeed"],
    )
    for key, line in enumerate(lines):
        parts = [points(piece["geom"]) for piece in pieces[key]]
        assert [piece["piece_no"] for piece in pieces[key]] == list(range(len(parts)))
        assert all(
            prev_part[-1] == next_part[0] for prev_part, next_part in pairwise(parts)
        )
        lengths = [
            sum(dist(*segment) for part in geometry for segment in pairwise(part))
            for geometry in (parts, [line or []])
        ]
        assert lengths[0] == pytest.approx(lengths[1], abs=1e-11)
        for row in expected_rows:
            if key in (row[0], row[2]) and row[4] != "overlap":
                assert (
                    min(dist(row[5:7], part[end]) for part in parts for end in (0, -1))
                    < 1e-11
                )


@given(st.permutations(range(30)), st.sets(st.integers(0, 29)))
def test_list_ranking_handles_paths_and_cycles(successors, terminals):
    successors = [
        -1 if link in terminals else successor
        for link, successor in enumerate(successors)
    ]
    heads, offsets = rank_links(np.array(successors), np.arange(1, 31))
    expected_ranks = {}
    for head in sorted(range(30), key=successors.__contains__):
        link, offset = head, 0
        while link >= 0 and link not in expected_ranks:
            expected_ranks[link] = head, offset
            link, offset = successors[link], offset + link + 1
    assert list(zip(heads, offsets)) == [expected_ranks[link] for link in range(30)]


def test_biconnected_components_match_brute_force_without_locality(spark):
    rng, session = Random(2), spark.newSession()
    session.conf.set("spark.trackbed.taskRows", "150")
    session.conf.set("spark.trackbed.blockRows", "32")
    pairs = [
        *pairwise([*range(120), 0]),
        *((120, leaf) for leaf in range(119, 200) if leaf != 120),
        (150, 151),
    ]
    pairs += [rng.sample(range(200, 290), 2) for _ in range(95)]
    node_ids = rng.sample(range(290), 290)
    edges = list({tuple(sorted(node_ids[node] for node in pair)) for pair in pairs})
    disconnected_counts, blocks = find_bridges_and_blocks(edges)
    edges_df = session.createDataFrame(
        [(n, *edge) for n, edge in enumerate(edges)],
        "edge bigint, src bigint, dst bigint",
    )
    expected_rows = [
        (n, min(map(edges.index, blocks[edge])), disconnected_counts[edge])
        for n, edge in enumerate(edges)
    ]
    assert sorted_rows(biconnected_components(edges_df.coalesce(2))) == expected_rows
