"""Optimal piecewise-linear segmentation of one block of a profile, given the costs of the remaining profile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Costs within this tolerance are tied; ties resolve to the earlier end vertex.
TIE_TOLERANCE = 1e-9
# Cost changes below this threshold are treated as rounding error.
CONVERGENCE_TOLERANCE = 1e-11

SOLUTION_TYPE = pa.struct(
    {
        "drops": pa.list_(pa.float64()),
        "slacks": pa.list_(pa.float64()),
        "ends": pa.list_(pa.int64()),
        "exits": pa.list_(pa.int64()),
        "needs": pa.int64(),
        "kept": pa.int64(),
    }
)

_BAND_ENTRIES = 1 << 14
_INITIAL_WIDTH = 32


def compute_chord_costs(
    x: np.ndarray, z: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared errors of the chord and least-squares line from each start to its next ``width`` vertices."""
    indices = np.minimum(starts[:, None] + np.arange(1, width + 1), len(x) - 1)
    dx, dz, count = (
        x[indices] - x[starts, None],
        z[indices] - z[starts, None],
        np.arange(2, width + 2),
    )
    # Detrend to keep the sums small; this doesn't affect the errors.
    dz -= dx * (dz[:, -1:] / dx[:, -1:])
    sx, sz, sxx, sxz, szz = (
        np.cumsum(terms, 1) for terms in (dx, dz, dx * dx, dx * dz, dz * dz)
    )
    slope = dz / dx
    fit_errors = (
        szz - sz * sz / count - (sxz - sx * sz / count) ** 2 / (sxx - sx * sx / count)
    )
    return np.maximum(szz - slope * (2 * sxz - slope * sxx), 0), np.maximum(
        fit_errors, 0
    )


def solve(
    x: np.ndarray,
    z: np.ndarray,
    drops: np.ndarray,
    slacks: np.ndarray,
    n_owned: int,
    penalty: float,
) -> dict:
    """For each of the first ``n_owned`` vertices, find where the first section of its optimal segmentation ends.

    ``drops`` is each vertex's optimal cost minus the next vertex's, and ``slacks`` is the cost saved by relaxing its
    first section to a least-squares line. Both are fixed for vertices after the block. A chord's error is at least the
    sum of the least-squares errors of its two parts, so the search is pruned at any vertex where the fit error so far
    plus the relaxed cost from there is already too high.

    The result holds the updated ``drops`` and ``slacks``, the section ``ends``, and the ``exits`` at which each
    segmentation leaves the block. ``needs`` is the number of lookahead vertices required after the block, or one more
    than are available if the search ran out. ``kept`` is the number of leading vertices whose costs are unchanged.
    """
    size = len(x)
    best = np.append(np.cumsum(drops[-2::-1])[::-1], 0) if size > 1 else np.zeros(1)
    best -= best[min(n_owned, size - 1)]
    relaxed = best - slacks
    ends = np.full(n_owned, size)
    exits = np.full(n_owned, size)
    scan_end = 0
    width = _INITIAL_WIDTH
    band_start = size
    for start in reversed(range(min(n_owned, size - 1))):
        while True:
            if start < band_start:
                band_start = max(0, start + 1 - max(1, _BAND_ENTRIES // width))
                chord_costs, fit_costs = compute_chord_costs(
                    x, z, np.arange(band_start, start + 1), width
                )
            window = slice(start + 1, min(start + 1 + width, size))
            count = window.stop - window.start
            totals = chord_costs[start - band_start, :count] + best[window]
            fit_row = fit_costs[start - band_start, :count]
            running_min = np.minimum.accumulate(totals)
            pruned = np.flatnonzero(
                fit_row[:-1] + relaxed[window][1:]
                > running_min[:-1] + penalty + 1000 * TIE_TOLERANCE
            )
            if len(pruned) or window.stop == size:
                break
            width, band_start = 2 * width, size
        n_scanned = pruned[0] + 2 if len(pruned) else count + 1
        scan_end = max(scan_end, start + 1 + n_scanned)
        min_cost = running_min[:n_scanned][-1]
        best[start] = min_cost + penalty
        relaxed[start] = (
            min(min_cost, (fit_row + best[window])[:n_scanned].min()) + penalty
        )
        end = ends[start] = start + 1 + (totals <= min_cost + TIE_TOLERANCE).argmax()
        exits[start] = exits[end] if end < n_owned else end
        if start == band_start and 4 * n_scanned < width:
            width = max(_INITIAL_WIDTH, width // 2)

    updated = np.append(-np.diff(best), 0)[:n_owned], (best - relaxed)[:n_owned]
    changed = np.flatnonzero(
        np.abs(np.stack(updated) - [drops[:n_owned], slacks[:n_owned]]).max(0)
        > CONVERGENCE_TOLERANCE
    )
    n_unchanged = changed[0] if len(changed) else n_owned
    return dict(
        drops=updated[0],
        slacks=updated[1],
        ends=ends,
        exits=exits,
        needs=max(0, scan_end - n_owned),
        kept=n_unchanged,
    )


def make_batch_solver(penalty: float):
    """Return a function that applies ``solve`` to each struct of arguments in an Arrow batch."""

    def solve_blocks(blocks):
        return pa.array(
            [solve(*arguments, penalty) for arguments in _iter_solver_args(blocks)],
            SOLUTION_TYPE,
        )

    return solve_blocks


def _iter_solver_args(blocks: pa.StructArray) -> Iterator[tuple]:
    for block in blocks:
        yield *(
            block[name].values.to_numpy() for name in ("x", "z", "drops", "slacks")
        ), block["own"].as_py()


def walk(chain: dict) -> list[int]:
    """Return a block's section start vertices by following ``ends`` from its ``entry`` vertex."""
    starts = [chain["entry"]]
    while (next_start := chain["ends"][starts[-1]]) < len(chain["ends"]):
        starts.append(next_start)
    return starts
