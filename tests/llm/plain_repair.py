"""Reference conversation repair that searches all edit sequences in order of cost, then lexicographically."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from forcelake.llm.edit_paths import EditCosts

_COMPLETE_ROLE_PATTERN = re.compile("(s?(ua)+)?")
_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the minimum cost, the audit string and the repaired (role, text) pairs."""
    faults = detect_faults(turns)
    heap = [(0, "", 0, "", ())]
    visited = defaultdict(list)
    while True:
        cost, audit, position, role_initials, repaired_turns = heapq.heappop(heap)
        if position == len(turns) and _COMPLETE_ROLE_PATTERN.fullmatch(role_initials):
            return cost, audit, repaired_turns
        # An earlier path to this state dominates, unless it has the same cost and its audit is a prefix of this one.
        prior_paths = visited[position, role_initials[-1:]]
        if not _ROLE_PREFIX_PATTERN.fullmatch(role_initials) or any(
            c < cost or not audit.startswith(a) for c, a in prior_paths
        ):
            continue
        prior_paths.append((cost, audit))
        edits = [("I", costs.insert, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                heap,
                (
                    cost + costs.delete,
                    audit + "D",
                    position + 1,
                    role_initials,
                    repaired_turns,
                ),
            )
            if faults[position] in (None, "truncated"):
                (_, role, text), penalty = turns[position], costs.truncated * (
                    faults[position] == "truncated"
                )
                edits.append(("K", penalty, 1, role, text))
                edits += [
                    ("R", costs.rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for op, edit_cost, step, role, text in edits:
            next_state = (
                position + step,
                role_initials + (role[:1] or "?"),
                (*repaired_turns, (role, text)),
            )
            heapq.heappush(heap, (cost + edit_cost, audit + op, *next_state))


def group_sorted_turns(rows: list[tuple]) -> dict[object, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(
            key=lambda row: (
                row[0] is not None,
                row[0] or 0,
                row[1].encode(),
                row[2].encode(),
            )
        )
    return conversations


def reference_report(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    faults = detect_faults(turns)
    cost, audit, repaired_turns = find_min_cost_repair(turns, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
        ).hexdigest(),
    )
