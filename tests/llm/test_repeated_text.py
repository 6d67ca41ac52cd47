"""Passage and byte dedup against plain versions that compare every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from arledger.llm import tokens
from arledger.llm.byte_dedup import drop_repeated_bytes
from arledger.llm.passage_dedup import drop_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, start int, gram string"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts: shared passages, copies, edited copies, periodic text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéü") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 25))] for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[0], texts[1], texts[2].replace("a", "b", 2), "a " * 90, "a " * 40, "ab" * 80, "", None, "  \n ", "x"]
    texts.append(" ".join(texts[i] or "" for i in range(20)))
    return [(i * 3 - 5, t, 1, "x") for i, t in enumerate(texts)]


def passages_by_hand(rows: list[tuple], window: int) -> Counter:
    first: dict[tuple, int] = {}
    split = [(i, WORDS.findall(t or "")) for i, t, *_ in rows]
    order = lambda i: 2**63 if i is None else i
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = Counter()
    for i, w in split:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < order(i) for j in range(window)}
        out[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    return out


def bytes_by_hand(rows: list[tuple], window: int) -> Counter:
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(b[k : k + window] for _, b in data for k in range(len(b) - window + 1))
    out = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - window + 1):
            if seen[b[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i, len(b), sum(gone), runs, hashlib.md5(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()] += 1
    return out


@pytest.mark.parametrize("seed,window,gram", [(1, 12, 5), (2, 7, 3), (3, 5, 5)])
def test_passages(spark, seed, window, gram):
    rows = corpus(seed)
    rows += [rows[4], (None, rows[5][1], 1, None), (rows[7][0], rows[9][1], None, None)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window=window, gram=gram)
    assert Counter(map(tuple, got.collect())) == passages_by_hand(rows, window)


@pytest.mark.parametrize("seed,window,gram,wide", [(1, 30, 10, 20_000), (2, 25, 8, 1), (3, 40, 12, 3)])
def test_bytes(spark, seed, window, gram, wide):
    rows = corpus(seed)
    rows += [rows[4], (None, rows[5][1], 1, None), (rows[7][0], rows[9][1], None, None)]
    got = drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), window=window, gram=gram, wide=wide).collect()
    assert Counter((*r[:4], hashlib.md5(r[4]).hexdigest()) for r in got) == bytes_by_hand(rows, window)


def test_passage_held_twice_of_which_an_earlier_text_has_a_part(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    rows = []
    for k in range(8):
        shared = words(f"s{k}-", 40)
        twice = [*words(f"a{k}-", 9), *shared, *words(f"b{k}-", 9), *shared, *words(f"c{k}-", 9)]
        rows += [(10 * k, " ".join([*words(f"d{k}-", 9), *shared[:17], *words(f"e{k}-", 9)]), 1, "x"), (10 * k + 1, " ".join(twice), 1, "x")]
        # Two rows of one id, and two without an id, hold the passage once each.
        rows += [(10 * k + 2, " ".join([*words(f"{c}{k}-", 9), *shared]), 1, "x") for c in "fg"]
        rows += [(None, " ".join([*words(f"{c}{k}-", 9), *shared[:30]]), 1, "x") for c in "hi"]
    got = Counter(map(tuple, drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=12, gram=5).collect()))
    assert got == passages_by_hand(rows, 12)
    assert [n for i, _, n, _ in sorted((r for r in got if r[0] is not None), key=lambda r: r[0]) if i % 10 == 1] == [34] * 8


def test_window_minima_of_a_long_text():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**64, (1 << 24) + 5000, dtype=np.uint64)
    values[-9000:] = rng.integers(0, 4, 9000, dtype=np.uint64) << np.uint64(40)
    got = tokens.window_minima(values, 50)
    near = len(values) - 12_000
    plain = np.lib.stride_tricks.sliding_window_view(values[near:] >> np.uint64(24), 50).argmin(axis=1)
    assert len(got) == len(values) - 49
    assert (got[near:] == plain + near + np.arange(len(plain))).all()
    assert (got[: 1 << 20] == tokens.window_minima(values[: (1 << 20) + 49], 50)).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(none).count() == 0
    assert drop_repeated_bytes(none).count() == 0
