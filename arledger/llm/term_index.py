"""A minimal acyclic transducer that maps the terms of a sorted list to their places in it.

States and arcs are sorted arrays, built and walked by vector operations over all terms at once.
Terms that end alike share states; the numbers on the arcs of a term add up to its place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from arledger.llm import tokens

_U = np.uint64
_ENDS = _U(0xD6E8FEB86659FD93)


class Transducer(NamedTuple):
    """``arcs`` are sorted by state * 256 + byte; ``to`` and ``skips`` are their targets and the terms they pass over."""

    arcs: np.ndarray
    to: np.ndarray
    skips: np.ndarray
    final: np.ndarray
    start: int

    def pack(self) -> bytes:
        sizes = np.array([len(self.arcs), len(self.final), self.start], dtype=np.int64)
        return b"".join(np.ascontiguousarray(a).tobytes() for a in (sizes, self.arcs, self.to, self.skips, self.final))


def unpack(data: bytes) -> Transducer:
    arcs, states, start = map(int, np.frombuffer(data, dtype=np.int64, count=3))
    at = 24
    parts = []
    for kind, count in ((np.int64, arcs), (np.int32, arcs), (np.int32, arcs), (np.bool_, states)):
        parts.append(np.frombuffer(data, dtype=kind, count=count, offset=at))
        at += count * np.dtype(kind).itemsize
    return Transducer(*parts, start)


def _shared(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many leading bytes each term shares with the one before."""
    size = np.diff(offsets)
    shared = np.zeros(len(size), dtype=np.int64)
    active = np.arange(1, len(size))
    depth = 0
    while len(active):
        active = active[np.minimum(size[active], size[active - 1]) > depth]
        active = active[data[offsets[active] + depth] == data[offsets[active - 1] + depth]]
        depth += 1
        shared[active] = depth
    return shared


def build(data: np.ndarray, offsets: np.ndarray) -> Transducer:
    """The transducer of the distinct terms ``data[offsets[i]:offsets[i + 1]]``, which are in byte order and not empty.

    First a tree of prefixes is laid out: each term adds a node for each byte after those it shares
    with the term before. Then nodes with the same endings below them, told by a 64-bit hash, become one state.
    """
    size, shared = np.diff(offsets), _shared(data, offsets)
    fresh = size - shared
    term = np.repeat(np.arange(len(size)), fresh)
    first = np.append(0, np.cumsum(fresh))
    depth = np.arange(len(term)) - first[term] + shared[term] + 1
    label = data[offsets[term] + depth - 1].astype(np.int64)
    # Node 0 is the root; the others follow in the order of terms. The parent of a term's first node is
    # the latest node of the depth above.
    key = depth * len(size) + term
    order = np.argsort(key)
    opening = first[:-1]
    above = np.searchsorted(key[order], (depth[opening] - 1) * len(size) + term[opening], side="right") - 1
    parent = np.arange(len(term))
    parent[opening] = np.where(depth[opening] == 1, 0, order[np.maximum(above, 0)] + 1)
    nodes = len(term) + 1
    final = np.zeros(nodes, dtype=bool)
    final[first[1:]] = True
    count, below = final.astype(np.int64), np.where(final, _ENDS, _U(0))
    levels = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
    for low, high in zip(levels[-2::-1], levels[:0:-1], strict=True):
        level = order[low:high]
        np.add.at(count, parent[level], count[level + 1])
        np.add.at(below, parent[level], tokens.mix(tokens.mix(below[level + 1]) + label[level].astype(np.uint64)))
    _, chosen, state = np.unique(below, return_index=True, return_inverse=True)
    # Siblings follow each other by parent and then by term, which is the order of their bytes.
    siblings = np.argsort(parent, kind="stable")
    passed = np.cumsum(count[siblings + 1]) - count[siblings + 1]
    group = parent[siblings]
    skips = passed - passed[np.searchsorted(group, group)] + final[group]
    real = chosen[state[group]] == group
    arcs = state[group] * 256 + label[siblings]
    arcs, to, skips = arcs[real], state[siblings + 1][real].astype(np.int32), skips[real].astype(np.int32)
    by_arc = np.argsort(arcs)
    return Transducer(arcs[by_arc], to[by_arc], skips[by_arc], final[chosen], int(state[0]))


def places(index: Transducer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The place of each term in the sorted list, or -1 for terms that are not in it."""
    size = np.diff(offsets)
    state = np.full(len(size), index.start)
    place = np.zeros(len(size), dtype=np.int64)
    active, depth = np.flatnonzero(size > 0), 0
    place[size == 0] = -1
    while len(active):
        arc = state[active] * 256 + data[offsets[active] + depth]
        at = np.minimum(np.searchsorted(index.arcs, arc), len(index.arcs) - 1)
        known = index.arcs[at] == arc
        place[active[~known]] = -1
        active, at = active[known], at[known]
        place[active] += index.skips[at]
        state[active] = index.to[at]
        depth += 1
        ended = size[active] == depth
        place[active[ended & ~index.final[state[active]]]] = -1
        active = active[~ended]
    return place


def terms_at(index: Transducer, wanted: np.ndarray) -> list[bytes]:
    """The terms at the given places of the sorted list."""
    state, left = np.full(len(wanted), index.start), wanted.astype(np.int64)
    # The arcs of a state pass over more and more terms.
    passed = (index.arcs >> 8 << 32) + index.skips
    letters: list[bytearray] = [bytearray() for _ in wanted]
    active = np.arange(len(wanted))
    while len(active):
        active = active[~(index.final[state[active]] & (left[active] == 0))]
        at = np.searchsorted(passed, (state[active] << 32) + left[active], side="right") - 1
        for i, byte in zip(active.tolist(), (index.arcs[at] & 255).tolist(), strict=True):
            letters[i].append(byte)
        state[active] = index.to[at]
        left[active] -= index.skips[at]
    return list(map(bytes, letters))
