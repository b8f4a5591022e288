"""Properties of the code that runs inside tasks."""

from itertools import combinations
from math import dist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.brute.base import components
from tests.brute.surveys import merge_pieces
from tests.brute.terrain import fill_nodata
from trackbed.kernels.filling import fill_holes
from trackbed.kernels.graphs import label_components
from trackbed.kernels.pieces import order_pieces, snap_ends

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FULL_SLICE = slice(None), slice(None)


def assert_orders_like_brute_force(ends):
    pieces = [
        [(a, 0, 3 * n), (0.5, n, 3 * n + 1), (b, 0, 3 * n + 2)]
        for n, (a, b) in enumerate(ends)
    ]
    found = order_pieces([value for a, b in ends for value in (a, 0, b, 0)])
    turned = [
        pieces[abs(number) - 1][:: np.sign(number)] for number in found["chain"] or []
    ]
    line = [
        point for at, piece in enumerate(turned) for point in piece[bool(at) :]
    ] or None
    assert (found["status"], line) == merge_pieces(
        [[dict(zip("xyz", point)) for point in piece] for piece in pieces]
    )


@thorough_settings
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=5)
)
def test_any_pieces_get_the_right_status(ends):
    assert_orders_like_brute_force(ends)


@thorough_settings
@given(st.lists(st.booleans(), min_size=1, max_size=9), st.booleans(), st.randoms())
def test_shuffled_lines_and_rings_are_sewn_together_again(flips, is_ring, random):
    nodes = len(flips) + (not is_ring)
    ends = [
        (at, (at + 1) % nodes)[:: -1 if flip else 1] for at, flip in enumerate(flips)
    ]
    assert_orders_like_brute_force(random.sample(ends, len(ends)))


@thorough_settings
@given(
    st.lists(
        st.tuples(st.floats(-0.03, 0.03), st.floats(-0.03, 0.03)),
        min_size=2,
        max_size=14,
    )
)
def test_ends_snap_to_the_least_of_their_chain(ends):
    groups = components(
        ends, (pair for pair in combinations(ends, 2) if dist(*pair) <= 0.01)
    )
    snapped = snap_ends([value for end in ends for value in end], 0.01)
    assert snapped == [value for end in ends for value in min(groups[end])]


@thorough_settings
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_components_of_a_block(edges):
    groups = components(range(30), edges)
    assert label_components(30, *np.array(edges).T).tolist() == [
        min(groups[node]) for node in range(30)
    ]


@thorough_settings
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=24),
        elements=st.floats(1, 999),
        fill=st.just(np.nan),
    ),
    st.integers(1, 20),
)
def test_filling_finds_the_nearest_cell_of_each_quadrant(grid, reach):
    np.testing.assert_allclose(
        fill_holes(grid, FULL_SLICE, reach), fill_nodata(grid, reach)
    )


def test_holes_in_a_row_are_interpolated():
    assert fill_holes(np.array([[10, np.nan, np.nan, 40]]), FULL_SLICE, 100)[
        0
    ] == pytest.approx([10, 20, 30, 40])
