"""The cheapest repair of a conversation whose turns are not in order, and of equal ones the first by name.

A turn's possible edits are the arcs of a graph over states: what the last kept turn was.  Costs to the end
come from a pass over the turns from last to first.  Then the arcs that can lie on a cheapest repair are
ranked by their audit, the initials of the edits from there on: first by one letter, then by two, four and
so on, each rank from those of two halves.  The ranks choose, and the same doubled pointers trace the choice.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

#: What the last turn that stays was: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that must come next, if it isn't a first system turn.
NEXT = (USER, USER, ASSISTANT, USER)
#: From which state a turn with a known role may stay as it is.
_MAY_FOLLOW = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Edits by initial, in the order of those; an audit's end comes before all.
EDITS = ("", "D", "I", "K", "R")
END, DELETE, INSERT, KEEP, REROLE = range(5)
COSTS = (0, 2, 5, 0, 1)
TRUNCATED_COST = 5

#: Costs from each state to the end, when no turn is left.
CLOSED = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def turn_code(initial: str, fault: int) -> int:
    """A turn as a number below 16, from the first letter of its role and its fault."""
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial, START) + 4 * fault


class Edit(NamedTuple):
    """One edit on the chosen path.  ``row`` counts the turns of all sequences, and one more for each one's end."""

    row: int
    state: int
    kind: int


@functools.lru_cache(None)
def _before(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], np.ndarray]:
    """Costs before a turn from those after it, and the state that each cheapest edit leads to (-1: not cheapest)."""
    role, fault = code % 4, code // 4
    late = TRUNCATED_COST if fault == TRUNCATED else 0
    targets = np.full((4, len(EDITS)), -1)
    options = []
    for state in range(4):
        ways = {DELETE: (COSTS[DELETE], state)}
        if fault not in (BLANK, DUPLICATE):
            ways[REROLE] = COSTS[REROLE] + late, NEXT[state]
            if state in _MAY_FOLLOW.get(role, ()):
                ways[KEEP] = COSTS[KEEP] + late, role
        options.append({edit: (cost + after[to], to) for edit, (cost, to) in ways.items()})
    costs = [min(cost for cost, _ in ways.values()) for ways in options]
    for _ in range(2):  # an insert leads to another state before the same turn, and two at most can pay
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    for state, ways in enumerate(options):
        ways[INSERT] = COSTS[INSERT] + costs[NEXT[state]], NEXT[state]
        for edit, (cost, to) in ways.items():
            if cost == costs[state]:
                targets[state, edit] = to
    return tuple(costs), targets


def _end_targets(closed: bool) -> np.ndarray:
    """What can follow the last turn: the audit's end, or inserts where the conversation may not end yet."""
    targets = np.full((4, len(EDITS)), -1)
    for state in range(4):
        if closed and state in (SYSTEM, USER):
            targets[state, INSERT] = NEXT[state]
        else:
            targets[state, END] = state
    return targets


_CLOSED_TARGETS, _OPEN_TARGETS = _end_targets(True), _end_targets(False)


def costs_before(codes: Iterable[int], after: Sequence[int]) -> tuple[int, ...]:
    """The cheapest costs to the end from each state before the turns ``codes``, given those after them.

    Only differences count, so the least is taken off every time; the numbers stay small.
    """
    costs = tuple(after)
    for code in reversed(list(codes)):
        costs, _ = _before(code, costs)
        least = min(costs)
        costs = tuple(c - least for c in costs)
    return costs


class Part(NamedTuple):
    """Turns in a row of one conversation: all, or those between ``entry`` and further ones that cost ``after``."""

    codes: Sequence[int]
    entry: int = START
    after: tuple[int, ...] | None = None


def least_repairs(parts: Sequence[Part]) -> list[list[Edit]]:
    """The cheapest edits of each part, in order; of equal costs those whose initials come first.

    The last edit of a part is its ``END``, whose state is the one that the part leaves.
    """
    targets, starts = [], []
    for codes, entry, after in parts:
        starts.append(4 * len(targets) + entry)
        rows = [_CLOSED_TARGETS if after is None else _OPEN_TARGETS]
        costs = CLOSED if after is None else after
        for code in reversed(codes):
            costs, arcs = _before(code, costs)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            rows.append(arcs)
        targets += reversed(rows)
    if not targets:
        return []
    to = np.array(targets)
    row, state, kind = np.nonzero(to >= 0)
    node = 4 * row + state
    ahead = 4 * (row + np.isin(kind, (DELETE, KEEP, REROLE))) + to[row, state, kind]

    def least_arcs(rank: np.ndarray) -> np.ndarray:
        """Each node's arc of the least rank."""
        order = np.lexsort((rank, node))
        chosen = np.zeros(4 * len(to), np.int64)
        first = np.flatnonzero(np.diff(node[order], prepend=-1))
        chosen[node[order][first]] = order[first]
        return chosen

    rank = kind
    # Edits of one node differ in their initials, so one letter tells which comes next on the least path.
    follow = np.where(kind == END, np.arange(len(kind)), least_arcs(rank)[ahead])
    pointers = [follow]
    while (kind[follow] != END).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[follow], return_inverse=True)[1]
        follow = follow[follow]
        pointers.append(follow)
    path = least_arcs(rank)[starts]
    for follow in pointers:
        path = np.union1d(path, follow[path])
    # Inserts before a turn come first, in the order of their states.
    path = path[np.lexsort((state[path], kind[path] != INSERT, row[path]))]
    edits = [Edit(*e) for e in zip(row[path].tolist(), state[path].tolist(), kind[path].tolist())]
    ends = [k + 1 for k, edit in enumerate(edits) if edit.kind == END]
    return [edits[a:b] for a, b in zip([0, *ends], ends)]
