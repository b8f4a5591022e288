"""Blockwise Viterbi search for the minimum-cost sequence of ways along a route.

Each row of a block has an ``idx`` and ``options``: the candidate ways (``way_id, cost, gates``) for that
point. The first candidate has no way and represents the off-map state. Costs are integers, so their
sums don't depend on how a route is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

INFINITE_COST = 1 << 62


@dataclass(frozen=True)
class PathSearch:
    """Viterbi search with fixed transition costs.

    Staying on a way is free, and switching to a way that shares a gate costs ``change_cost``.
    Leaving and rejoining the mapped track each cost ``break_cost``.
    """

    change_cost: int
    break_cost: int

    def choose(self, block: pa.Table) -> pa.Table:
        """Replace each row's ``options`` with the ``chosen`` candidate on the block's minimum-cost path."""
        block = block.sort_by("idx").combine_chunks()
        options = block["options"].chunk(0)
        # Encode the backpointer as the least significant digit of each cumulative cost, in base ``radix``.
        radix = int(options.value_lengths().to_numpy().max())
        costs, backpointers = [option["cost"] for option in options[0].as_py()], []
        for previous, current in pairwise(point.as_py() for point in options):
            encoded = [cost * radix + idx for idx, cost in enumerate(costs)]
            arrival_costs = self._reach(previous, encoded, current, min, radix)
            backpointers.append([cost % radix for cost in arrival_costs])
            costs = [
                cost // radix + option["cost"]
                for cost, option in zip(arrival_costs, current)
            ]
        indices = options.offsets.to_numpy()[:-1] + _backtrack(
            backpointers, costs.index(min(costs))
        )
        return block.drop_columns("options").append_column(
            "chosen", options.values.take(indices)
        )

    def cross(self, block: pa.Table) -> pa.Table:
        """Compute the block's end-to-end cost matrix, ``crossings``.

        Entry ``[i][j]`` is the minimum cost from candidate j of the first point to candidate i of the last.
        """
        options = block.sort_by("idx")["options"]
        costs = list(np.where(np.eye(len(options[0]), dtype=bool), 0, INFINITE_COST))
        for previous, current in pairwise(point.as_py() for point in options):
            arrival_costs = self._reach(previous, costs, current, np.minimum, 1)
            costs = [
                cost + option["cost"] for cost, option in zip(arrival_costs, current)
            ]
        return (
            block.select(["relcislo", "_block"])
            .slice(0, 1)
            .append_column("crossings", pa.array([costs]))
        )

    def _reach(
        self,
        previous: list[dict],
        costs: list,
        current: list[dict],
        min_fn: Callable,
        scale: int,
    ) -> list:
        """Return the minimum cost of reaching each ``current`` candidate, given the ``previous`` ones' ``costs``."""
        cost_by_way, cost_by_gate = {}, {}
        for option, cost in zip(previous, costs):
            cost_by_way[option["way_id"]] = cost
            for gate in option["gates"]:
                cost_by_gate[gate] = min_fn(cost_by_gate.get(gate, cost), cost)
        arrival_costs = [
            min_fn(costs[0], reduce(min_fn, costs) + scale * self.break_cost)
        ]
        rejoin_cost = arrival_costs[0] + scale * self.break_cost
        for option in current[1:]:
            switch_costs = (
                cost_by_gate[gate] + scale * self.change_cost
                for gate in option["gates"]
                if gate in cost_by_gate
            )
            arrival_costs.append(
                reduce(
                    min_fn,
                    switch_costs,
                    min_fn(cost_by_way.get(option["way_id"], rejoin_cost), rejoin_cost),
                )
            )
        return arrival_costs


def settle_seams(blocks: pa.Table) -> pa.Table:
    """Combine a route's block cost matrices to find the optimal candidate at each block boundary."""
    cost_matrices = blocks.sort_by("_block")["crossings"]
    costs = np.array(cost_matrices[0].as_py()).min(axis=1)
    backpointers = []
    for matrix in cost_matrices[1:]:
        path_costs = np.array(matrix.as_py()) + (costs - costs.min())
        backpointers.append(path_costs.argmin(axis=1))
        costs = path_costs.min(axis=1)
    selected = _backtrack(backpointers, costs.argmin())[:-1]
    return pa.table(
        {
            "relcislo": blocks["relcislo"][1:],
            "seam": np.arange(1, len(blocks)),
            "taken": selected,
        }
    )


def _backtrack(backpointers: list, final_state: int) -> np.ndarray:
    path = [final_state]
    for pointers in reversed(backpointers):
        path.append(pointers[path[-1]])
    return np.array(path[::-1], np.int64)
