"""A minimal acyclic transducer: a set of sorted terms that numbers each term by its place.

Terms with a common beginning share its states, and equal endings are merged, so
the automaton is as small as it can be.  Each edge holds how many terms come before those
behind it; along a term's path these add up to its ordinal.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable

import numpy as np

#: Terms consist of letters A-Z in any case and bytes of other alphabets; all other bytes (0 here) part them.
FOLD = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)],
                dtype=np.uint8)
#: Terms that are followed through the automaton side by side.
ABREAST = 1 << 19


class Transducer:
    """``keys`` are the sorted edges (state * 256 + byte), with a ``target`` state and the terms ``before`` each."""

    def __init__(self, keys: np.ndarray, target: np.ndarray, before: np.ndarray, final: np.ndarray) -> None:
        self.keys, self.target, self.before, self.final = keys, target, before, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """The automaton of distinct ``terms`` in ascending order, built in one pass."""
        states: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        last = b""

        def close(depth: int) -> None:
            """Give the last term's states below ``depth`` their numbers; equal ones share one."""
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = states.setdefault((final[0], tuple(edges)), len(states))
                path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            shared = len(os.path.commonprefix([last, term]))
            close(shared)
            path.extend(([False], []) for _ in term[shared:])
            path[-1][0][0] = True
            last = term
        close(0)
        states[path[0][0][0], tuple(path[0][1])] = len(states)
        below = np.zeros(len(states), dtype=np.int64)
        rows = []
        for state, (final, edges) in enumerate(states):
            below[state] = final
            for byte, target in edges:
                rows.append((state * 256 + byte, target, below[state]))
                below[state] += below[target]
        keys, target, before = np.array(rows, dtype=np.int64).reshape(-1, 3).T.copy()
        return cls(keys, target, before, np.array([final for final, _ in states]))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, target=self.target, before=self.before, final=self.final)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        return cls(**np.load(io.BytesIO(data)))

    def follow(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The ordinals of the terms at ``starts`` in the folded ``text``; -1 for terms not in the set.

        All terms advance by one byte at a time and drop out at their end or where no edge leads on.
        """
        out = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.keys):
            return out
        term, place = np.arange(len(starts)), starts
        state = np.full(len(starts), len(self.final) - 1, dtype=np.int64)
        ordinal = np.zeros(len(starts), dtype=np.int64)
        while len(term):
            byte = text[place]
            ended = byte == 0
            known = ended & self.final[state]
            out[term[known]] = ordinal[known]
            key = state * 256 + byte
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = ~ended & (self.keys[edge] == key)
            edge = edge[on]
            term, place, state = term[on], place[on] + 1, self.target[edge]
            ordinal = ordinal[on] + self.before[edge]
        return out

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The text number and the ordinal of every known term in ``texts``."""
        text = FOLD[np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", dtype=np.uint8)]
        starts = np.flatnonzero((text[1:] != 0) & (text[:-1] == 0)) + 1
        ends = np.cumsum([len(t) + 1 for t in texts])
        found = np.concatenate([np.zeros(0, dtype=np.int64)] + [
            self.follow(text, starts[i:i + ABREAST]) for i in range(0, len(starts), ABREAST)])
        known = found >= 0
        return np.searchsorted(ends, starts[known]), found[known]
