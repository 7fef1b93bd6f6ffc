"""A word list as a minimal acyclic transducer: each word leads to its token ids.

Words share their beginnings, and, as equal endings are merged, their ends too.
Every arc carries a number; the numbers along a word's path add up to the word's
place in the sorted list, which gives its ids. The automaton is a few flat
arrays in one file, so that workers of a machine map the same memory, and many
words are followed at once, one letter per step.

    8 bytes  magic
    counts   arcs, words, ids (int64 each)
    arcs     state * 256 + letter, ascending (int64); numbers (int32); next states (int32)
    words    where each word's ids begin, one bound more than words (int32)
    ids      (int32)

State 0 is the start. A word ends in a state by the arc of letter 0, which no word holds.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs

from churnlens.llm.files import create

MAGIC = b"WORDFST1"


def _minimal_automaton(words: Iterable[bytes]) -> list[dict[int, int]]:
    """Arcs (letter to state) of each state of the least automaton for ascending distinct words; state 0 is the start.

    Only the path of the last word is open to change. When the next word leaves
    it, the states behind the fork are final and each is replaced by an equal one
    seen before, if any.
    """
    states: list[dict[int, int]] = [{}]
    known: dict[tuple, int] = {}
    path, last, free = [0], b"", []

    def close(length: int) -> None:
        while len(path) > length + 1:
            state = path.pop()
            same = known.setdefault(tuple(states[state].items()), state)
            if same != state:
                states[path[-1]][last[len(path) - 1]] = same
                free.append(state)

    for word in words:
        word += b"\0"
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        for letter in word[shared:]:
            if free:
                new = free.pop()
                states[new] = {}
            else:
                new = len(states)
                states.append({})
            states[path[-1]][letter] = new
            path.append(new)
        last = word
    close(0)
    return states


def _numbered(states: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arcs reached from state 0 as sorted keys, numbers and next states."""
    below: dict[int, int] = {}
    open_states = [0]
    while open_states:
        state = open_states[-1]
        wanted = [s for s in states[state].values() if s not in below]
        if wanted:
            open_states += wanted
            continue
        open_states.pop()
        below[state] = sum(below[s] for s in states[state].values()) if states[state] else 1
    keys, numbers, targets = [], [], []
    for state in below:
        before = 0
        for letter, target in sorted(states[state].items()):
            keys.append(state * 256 + letter)
            numbers.append(before)
            targets.append(target)
            before += below[target]
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(numbers, np.int32)[order], np.array(targets, np.int32)[order]


def write_lexicon(entries: dict[bytes, list[int]], folder: str) -> str:
    """Compile words (none holds a zero byte) with their ids into a file of ``folder``; returns its path."""
    words = sorted(entries)
    keys, numbers, targets = _numbered(_minimal_automaton(words)) if words else (np.zeros(0, t) for t in (np.int64, np.int32, np.int32))
    bounds = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = [i for w in words for i in entries[w]]
    path, out = create(folder, ".lexicon")
    with out:
        out.write(MAGIC + np.array([len(keys), len(words), len(ids)], "<i8").tobytes())
        out.write(keys.astype("<i8").tobytes() + numbers.astype("<i4").tobytes() + targets.astype("<i4").tobytes())
        out.write(bounds.astype("<i4").tobytes() + np.array(ids, "<i4").tobytes())
    return path


class Lexicon:
    """A stored lexicon, mapped into memory where the file system allows it and read once where not."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        if isinstance(system, fs.LocalFileSystem):
            data = pa.memory_map(name).read_buffer()
        else:
            with system.open_input_file(name) as file:
                data = file.read_buffer()
        if data[:8].to_pybytes() != MAGIC:
            raise ValueError(f"{path} is not a lexicon")
        arcs, words, ids = np.frombuffer(data, "<i8", 3, 8).tolist()
        self.keys = np.frombuffer(data, "<i8", arcs, 32)
        self.numbers = np.frombuffer(data, "<i4", arcs, 32 + 8 * arcs)
        self.targets = np.frombuffer(data, "<i4", arcs, 32 + 12 * arcs)
        self.bounds = np.frombuffer(data, "<i4", words + 1, 32 + 16 * arcs)
        self.ids = np.frombuffer(data, "<i4", ids, 36 + 16 * arcs + 4 * words)

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start[i]:end[i]]`` in the list, or -1."""
        found = np.full(len(start), -1, np.int64)
        if not len(self.keys):
            return found
        word, at = np.arange(len(start)), start.copy()
        state, number = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        while len(word):
            ended = at == end[word]
            letter = np.where(ended, 0, data[np.minimum(at, len(data) - 1)])
            key = state * 256 + letter
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            # A zero byte inside a word is no end.
            known = (self.keys[arc] == key) & (ended | (letter > 0))
            number = number + self.numbers[arc]
            done = known & ended
            found[word[done]] = number[done]
            on = known & ~ended
            word, at, state, number = word[on], at[on] + 1, self.targets[arc[on]].astype(np.int64), number[on]
        return found
