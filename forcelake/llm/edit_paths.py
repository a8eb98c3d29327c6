"""Find minimum-cost edits that make a run of chat rows match the role pattern ``(s?(ua)+)?``, using prefix doubling.

A state is the last role emitted. A node is a row, the state before it, and the goal: the required state after the
run's last row. A cost table identifies each node's optimal outgoing edges, whose operation codes form its audit string.
Audits are ranked lexicographically by prefixes of length 1, 2, 4, ... using pointer jumping. The ranks break ties
between equal-cost goals, and the jump tables reconstruct the path. All runs in a batch are solved together.

Inserts belong to the following row, so no audit of a run is a prefix of another. Runs can therefore be merged using
only their :class:`PathSummary`, which allows one long conversation to be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from forcelake.llm.tasks import offsets_to_segment_ids

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Sentinel goal: the run ends its conversation, in whichever state is cheapest including the closing inserts.
CLOSING = -1
# Row fault codes. A row's kind is 4 * fault + the state of its role (START for an unknown role).
SOUND, TRUNCATED, UNUSABLE = FAULTS = range(3)

EDIT_OPS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(len(EDIT_OPS))

# Indexed by state: the expected next role, and the number of inserts needed to end the conversation.
_EXPECTED_NEXT_ROLE = np.array([USER, USER, ASSISTANT, USER])
_INSERTS_TO_CLOSE = np.array([0, 2, 1, 0])
_END_OF_RUN = len(FAULTS) * len(STATES)
_INFINITE_COST = 1 << 60


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; each truncated row that is not deleted adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insert must cost something."
            )


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the min-plus product of state-to-state cost matrices."""
    return np.minimum(
        (left[..., None] + right[..., None, :, :]).min(axis=-2), _INFINITE_COST
    )


@cache
def _build_transition_tables(
    costs: EditCosts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build transition tables indexed by row kind and state.

    Returns each operation's target state, its cost, and the minimum cost of consuming the row and reaching each state.
    """
    targets = np.zeros((_END_OF_RUN + 1, len(STATES), len(EDIT_OPS)), np.int64)
    op_costs = np.full(targets.shape, _INFINITE_COST)
    consume_costs = np.full((_END_OF_RUN + 1, len(STATES), len(STATES)), _INFINITE_COST)
    for kind, state in np.ndindex(_END_OF_RUN, len(STATES)):
        fault, role = divmod(kind, len(STATES))
        edges = {
            DELETE: (state, costs.delete),
            INSERT: (_EXPECTED_NEXT_ROLE[state], costs.insert),
        }
        if fault != UNUSABLE:
            penalty = costs.truncated * (fault == TRUNCATED)
            edges[REROLE] = _EXPECTED_NEXT_ROLE[state], costs.rerole + penalty
            if role == _EXPECTED_NEXT_ROLE[state] or (state, role) == (START, SYSTEM):
                edges[KEEP] = role, penalty
        for op, (target, cost) in edges.items():
            targets[kind, state, op], op_costs[kind, state, op] = target, cost
            if op != INSERT:
                consume_costs[kind, state, target] = min(
                    consume_costs[kind, state, target], cost
                )

    identity = np.where(np.eye(len(STATES)), 0, _INFINITE_COST)
    insert_costs = identity.copy()
    insert_costs[STATES, _EXPECTED_NEXT_ROLE] = costs.insert
    step_costs = _min_plus_product(
        _min_plus_product(insert_costs, insert_costs), consume_costs
    )
    step_costs[_END_OF_RUN] = identity
    return targets, op_costs, step_costs


class PathSummary(NamedTuple):
    """A run's minimum ``cost`` and the lexicographic ``rank`` of its best audit, by entry state and goal."""

    cost: np.ndarray
    rank: np.ndarray


class Edits(NamedTuple):
    """Ordered edits as parallel arrays: ``run``, operation (``letter``), ``row`` in the run and resulting ``state``."""

    run: np.ndarray
    letter: np.ndarray
    row: np.ndarray
    state: np.ndarray


def _select_final_states(
    cost: np.ndarray, rank: np.ndarray, costs: EditCosts
) -> np.ndarray:
    return np.lexsort((rank, cost + _INSERTS_TO_CLOSE * costs.insert))[..., 0]


class EditGraph:
    """Graph of optimal edits for a batch of runs, built from the flattened row ``kinds`` and the run ``offsets``."""

    def __init__(self, kinds: np.ndarray, offsets: np.ndarray, costs: EditCosts):
        self.costs = costs
        kinds = np.insert(kinds, offsets[1:], _END_OF_RUN)
        offsets = offsets + np.arange(len(offsets))
        self.first_rows = offsets[:-1]
        self.to_go = self._costs_to_go(kinds, offsets)
        self.letters, successors = self._least_optimal_arcs(kinds)
        self.ranks, self.jumps = self._ranked(successors)

    def _costs_to_go(self, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cost_to_go = _build_transition_tables(self.costs)[2][kinds]
        remaining_rows = (
            offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(kinds)) - 1
        )
        span = 1
        while len(rows := np.flatnonzero(remaining_rows > span)):
            cost_to_go[rows] = _min_plus_product(
                cost_to_go[rows], cost_to_go[rows + span]
            )
            span *= 2
        return cost_to_go

    def _least_optimal_arcs(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's smallest optimal operation and its successor.

        A node has at most one edge per operation. A node with no edges points to itself.
        """
        targets, op_costs, _ = _build_transition_tables(self.costs)
        nodes = np.arange(self.to_go.size, dtype=np.int32).reshape(self.to_go.shape)
        ops = np.full(nodes.shape, -1)
        successors = nodes.copy()
        for op in reversed(range(len(EDIT_OPS))):
            next_rows = np.minimum(
                np.arange(len(kinds)) + (op != INSERT), len(kinds) - 1
            )
            target_index = next_rows[:, None], targets[kinds, :, op]
            total_cost = op_costs[kinds, :, op, None] + self.to_go[target_index]
            is_optimal = (total_cost == self.to_go) & (total_cost < _INFINITE_COST)
            ops[is_optimal], successors[is_optimal] = (
                op,
                nodes[target_index][is_optimal],
            )
        return ops.ravel(), successors.ravel()

    def _ranked(self, successors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the rank of each node's full audit, and for each k a jump table to the node ``2 ** k`` edits ahead."""
        ranks, jumps = self.letters + 1, [successors]
        active = np.flatnonzero(ranks)
        while (next_ranks := ranks[jumps[-1][active]]).any():
            ranks[active] = (
                1
                + np.unique(
                    ranks[active] * (len(ranks) + len(EDIT_OPS)) + next_ranks,
                    return_inverse=True,
                )[1]
            )
            jumps.append(jumps[-1][jumps[-1]])
        return ranks.reshape(self.to_go.shape), jumps

    def summaries(self) -> PathSummary:
        return PathSummary(self.to_go[self.first_rows], self.ranks[self.first_rows])

    def least_paths(
        self, entries: np.ndarray, goals: np.ndarray
    ) -> tuple[np.ndarray, Edits]:
        """Return each run's minimum cost and edits from entry to goal, including closing inserts for ``CLOSING``."""
        run_ids = np.arange(len(entries))
        is_closing = goals == CLOSING
        cost, rank = (table[run_ids, entries] for table in self.summaries())
        goals = np.where(
            is_closing, _select_final_states(cost, rank, self.costs), goals
        )

        nodes = np.ravel_multi_index(
            (self.first_rows, entries, goals), self.to_go.shape
        )
        path = np.stack([run_ids, np.zeros_like(run_ids), nodes])[
            :, self.letters[nodes] >= 0
        ]
        for level, jump in enumerate(self.jumps):
            extension = np.stack([path[0], path[1] + (1 << level), jump[path[2]]])
            path = np.hstack([path, extension[:, self.letters[extension[2]] >= 0]])
        run, _, nodes = path[:, np.argsort(path[1], kind="stable")]
        rows = np.unravel_index(nodes, self.to_go.shape)[0] - self.first_rows[run]
        edits = [
            (
                run,
                self.letters[nodes],
                rows,
                np.unravel_index(self.jumps[0][nodes], self.to_go.shape)[1],
            )
        ]

        n_closing_inserts = _INSERTS_TO_CLOSE[goals] * is_closing
        states = goals
        for n_inserted in range(_INSERTS_TO_CLOSE.max()):
            states = _EXPECTED_NEXT_ROLE[states]
            run = np.flatnonzero(n_closing_inserts > n_inserted)
            edits.append(
                (run, np.full_like(run, INSERT), np.zeros_like(run), states[run])
            )
        edits = np.hstack(edits)
        sorted_edits = edits[:, np.argsort(edits[0], kind="stable")]
        return cost[run_ids, goals] + n_closing_inserts * self.costs.insert, Edits(
            *sorted_edits
        )


def merge_summaries(
    summaries: Sequence[PathSummary],
) -> tuple[PathSummary, list[np.ndarray]]:
    """Merge the summaries of consecutive runs.

    Also returns the boundary state after each run except the last, indexed by that run's entry and the final goal.
    """
    entry, goal = np.indices((len(STATES), len(STATES)))
    (cost, rank), boundary_tables = summaries[-1], []
    for summary in reversed(summaries[:-1]):
        total_cost = np.minimum(summary.cost[:, :, None] + cost, _INFINITE_COST)
        via = np.lexsort(
            (np.broadcast_to(summary.rank[:, :, None], total_cost.shape), total_cost),
            axis=1,
        )[:, 0]
        sort_key = summary.rank[entry, via] * (rank.max() + 1) + rank[via, goal]
        cost = total_cost[entry, via, goal]
        rank = np.unique(sort_key, return_inverse=True)[1].reshape(sort_key.shape)
        boundary_tables.append(via)
    return PathSummary(cost, rank), boundary_tables[::-1]


def trace_boundary_states(
    summaries: Sequence[PathSummary], entry: int, goal: int, costs: EditCosts
) -> list[int]:
    """Return the states on the optimal path through consecutive runs: ``entry``, each boundary state, and ``goal``."""
    merged, boundary_tables = merge_summaries(summaries)
    final_state = (
        _select_final_states(merged.cost[entry], merged.rank[entry], costs)
        if goal == CLOSING
        else goal
    )
    states = [entry]
    for via in boundary_tables:
        states.append(int(via[states[-1], final_state]))
    return [*states, goal]
