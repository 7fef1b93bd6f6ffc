"""The cheapest edits that give a conversation its order of speakers back.

A repaired conversation is empty, or an optional system message and then pairs of
user and assistant. Edits, taken in the order of the messages:

    D  delete the message          2, the only edit for a blank or repeated one
    I  insert an empty message     5, of the speaker who is due
    K  keep it                     0, and 5 more for a message that breaks off
    R  give it to the speaker due  1, and 5 more for a message that breaks off

Among the cheapest sequences the one least in ASCII order is taken. Costs come
from products of small cost matrices over doubled distances, which also lets a
conversation be cut into segments anywhere. A node is a message and the state of
the repair before it; on the nodes' cheapest edits, remaining sequences are
ranked by their first letter, their first two, four and so on, and the path
follows the pointers doubled along with the ranks.
"""

from __future__ import annotations

import numpy as np

#: A message's code: its speaker (0 other, 1 system, 2 user, 3 assistant) and 4 times its fault.
SOUND, BLANK, REPEATED, BROKEN = range(4)
SPEAKERS = ("", "system", "user", "assistant")
#: The code that closes a conversation.
END = 16
LETTERS = np.array(["", "D", "I", "K", "R"])
_END, _DELETE, _INSERT, _KEEP, _REROLE = range(5)
#: The speaker due after each state: 0 nothing yet, else the last speaker. It is also the state that follows.
DUE = (2, 2, 3, 2)
NEVER = 1 << 40


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost and next state by code, state and letter, and cost by code, state and next state with inserts before the message."""
    cost, target = np.full((END + 1, 4, 5), NEVER), np.zeros((END + 1, 4, 5), np.int64)
    for code in range(END + 1):
        speaker, fault = code % 4, code // 4
        for state, due in enumerate(DUE):
            edits = {_INSERT: (5, due)}
            if code == END:
                if state in (0, 3):
                    edits[_END] = (0, 0)
            else:
                edits[_DELETE] = (2, state)
                if fault in (SOUND, BROKEN):
                    broken = 5 * (fault == BROKEN)
                    edits[_REROLE] = (1 + broken, due)
                    if speaker == due or (speaker == 1 and state == 0):
                        edits[_KEEP] = (broken, speaker)
            for letter, (price, after) in edits.items():
                cost[code, state, letter], target[code, state, letter] = price, after
    steps = np.full((END + 1, 4, 4), NEVER)
    for code in range(END + 1):
        for state in range(4):
            at, paid = state, 0
            for _ in range(4):
                for letter in (_END, _DELETE, _KEEP, _REROLE):
                    to = target[code, at, letter]
                    steps[code, state, to] = min(steps[code, state, to], paid + cost[code, at, letter])
                at, paid = DUE[at], paid + 5
    return cost, target, steps


COST, TARGET, STEPS = _tables()
#: Costs from each state behind a closed conversation, and before its end.
CLOSED = np.array([0, NEVER, NEVER, NEVER])
BEFORE_END = np.minimum((STEPS[END] + CLOSED).min(axis=1), NEVER)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest way through two matrices of costs (or stacks of them)."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), NEVER)


def remaining(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each message, the cost matrix from before it to behind its segment."""
    costs, step = STEPS[codes], 1
    ends = np.repeat(bounds[1:], np.diff(bounds))
    while step < np.diff(bounds).max(initial=0):
        inside = np.flatnonzero(np.arange(len(codes)) + step < ends)
        costs[inside] = product(costs[inside], costs[inside + step])
        step *= 2
    return costs


def least_edits(codes: np.ndarray, bounds: np.ndarray, start: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """The least of the cheapest edits of each segment ``codes[bounds[g]:bounds[g + 1]]`` (none empty).

    ``start`` is the state before each segment, ``after`` the cost from each state
    behind it. Returns each segment's cost to the very end, and for all edits in
    order: segment, message, letter (a place in LETTERS) and state behind.
    """
    rows, segments = len(codes), len(bounds) - 1
    segment = np.repeat(np.arange(segments), np.diff(bounds))
    left = np.vstack([(remaining(codes, bounds) + after[segment][:, None, :]).min(axis=2), after]).ravel()
    # Nodes are numbered 4 * message + state; behind the messages stand the segments' ends.
    row = np.arange(rows)[:, None, None]
    behind = np.where(row == bounds[1:][segment][:, None, None] - 1, rows + segment[:, None, None], row + 1)
    to = 4 * np.where(np.arange(5) == _INSERT, row, behind) + TARGET[codes]
    price = COST[codes]
    cheapest = (price < NEVER) & (price + left[to] == left[: 4 * rows].reshape(rows, 4, 1))
    nodes, exits = 4 * (rows + segments), np.arange(4 * rows, 4 * (rows + segments))
    letter = np.append(np.where(cheapest.any(axis=2), cheapest.argmax(axis=2), 0).ravel(), np.full(len(exits), -1))

    def follow(letter: np.ndarray) -> np.ndarray:
        return np.append(np.take_along_axis(to.reshape(-1, 5), letter[: 4 * rows, None], 1).ravel(), exits)

    # A letter leads from a node to one other only, so the least first letter also fixes where longer sequences go on.
    rank, pointer, pointers, length = letter + 1, follow(letter), [], 1
    longest = 2 * int(np.diff(bounds).max(initial=0)) + 2
    while length < longest:
        pointers.append(pointer)
        rank = np.unique(rank * (nodes + 1) + rank[pointer], return_inverse=True)[1]
        pointer, length = pointer[pointer], 2 * length
    order = np.where(cheapest, np.arange(5) * (nodes + 1) + rank[to], np.iinfo(np.int64).max)
    letter[: 4 * rows] = order.reshape(-1, 5).argmin(axis=1)
    place = np.full(nodes, -1)
    path = 4 * bounds[:-1] + start
    place[path] = 0
    for k, pointer in enumerate(pointers):
        on = np.flatnonzero(place[: 4 * rows] >= 0)
        ahead = pointer[on]
        new = place[ahead] < 0
        place[ahead[new]] = place[on][new] + (1 << k)
    path = np.flatnonzero(place[: 4 * rows] >= 0)
    path = path[np.lexsort((place[path], segment[path // 4]))]
    return left[4 * bounds[:-1] + start], segment[path // 4], path // 4, letter[path], TARGET[codes[path // 4], path % 4, letter[path]]
