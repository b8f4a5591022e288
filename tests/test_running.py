"""Tests for the minimum running time simulation against constant-acceleration kinematics, using synthetic routes."""

from random import Random

import pytest

from tests.brute.running import run
from tests.compare import assert_same_rows, sorted_rows
from trackbed.operators.envelopes import with_slope_limited_envelope
from trackbed.plans.running import Train, simulate_fastest_runs

POINTS_SCHEMA = "relcislo bigint, idx int, z double, maxspeed int, station_id bigint"


def test_upper_bound_propagates_across_blocks_in_both_directions(tight):
    rng = Random(1)
    upper_bounds = {3: 900, 70: 5, 71: 400, 149: 60}
    max_increases, max_decreases = (
        [rng.randrange(5) for _ in range(150)] for _ in range(2)
    )
    rows = [
        (1, idx, upper_bounds.get(idx), max_increases[idx], max_decreases[idx])
        for idx in range(150)
    ] + [(2, 0, None, 1, 1)]
    points_df = tight.createDataFrame(
        rows, "relcislo bigint, idx int, top int, up int, down int"
    )

    def compute_envelope(idx):
        return min(
            bound
            + sum(max_increases[n + 1 : idx + 1])
            + sum(max_decreases[idx + 1 : n + 1])
            for n, bound in upper_bounds.items()
        )

    actual = sorted_rows(
        with_slope_limited_envelope(points_df, "top", "up", "down", "value"),
        "relcislo",
        "idx",
        "value",
    )
    assert actual == [(1, idx, compute_envelope(idx)) for idx in range(150)] + [
        (2, 0, None)
    ]


def test_simulated_runs_satisfy_equations_of_motion(tight):
    routes = {
        1: [(300.0, 108, None)] * 301,
        2: [(300 + 0.1 * idx, 108, None) for idx in range(301)],
        3: [
            (None, None, None),
            (300.0, 0, 7),
            (380.0, 999, 8),
            *[(300.0, 0, None)] * 40,
        ],
        4: [(300.0, 80, None)],
    }
    rows = [
        (route_id, idx, *point)
        for route_id, points in routes.items()
        for idx, point in enumerate(points)
    ]
    actual = simulate_fastest_runs(tight.createDataFrame(rows, POINTS_SCHEMA)).toArrow()
    assert_same_rows(
        actual,
        [
            (route_id, *row)
            for route_id, points in routes.items()
            for row in run(points)
        ],
    )

    flat_end, uphill_end = (
        row for row in actual.sort_by("relcislo").to_pylist() if row["idx"] == 300
    )
    assert flat_end["time_s"] == pytest.approx(
        3000 / 30 + 30 / (2 * 0.6) + 30 / (2 * 0.7), abs=0.01
    )
    assert uphill_end["traction_wh_t"] - uphill_end["braking_wh_t"] == pytest.approx(
        (9.81 * 30 + 0.03 * 3000) / 3.6
    )


def test_train_rejects_acceleration_too_low_for_steepest_gradient():
    with pytest.raises(ValueError, match="steepest"):
        Train(acceleration=0.3)
