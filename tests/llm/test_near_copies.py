"""The shingle join against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from arledger.llm.components import components
from arledger.llm.near_copies import meetings, near_copy_groups


def by_hand(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [r[0] for r in rows]
    return sorted((i, len(s), min(j for j, h in zip(ids, group, strict=True) if h == g)) for i, s, g in zip(ids, sets, group, strict=True))


def corpus(seed: int) -> list[tuple]:
    """Made-up texts: exact copies, edited copies near the threshold, shared lines and short texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    line = " ".join(word() for _ in range(30))
    texts = ["", None, " \t", "One", "one", "one two", "ONE  two", "one two three", "a " * 50, "a " * 60, "É x y z", "é x y z"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 20, 60, 120]))]
        for _ in range(rng.randint(1, 9)):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                edited[rng.randrange(len(base))] = word()
            texts.append(" ".join(edited) + (" " + line if rng.random() < 0.3 else ""))
    rng.shuffle(texts)
    return [(7 * i + 3, t, None, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,size,percent,limit", [(1, 3, 90, 4_000_000), (2, 5, 80, 4_000_000), (3, 2, 70, 300)])
def test_groups(spark, seed, size, percent, limit):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string, root int").repartition(4)
    got = near_copy_groups(docs, size, percent, cluster_shingles=limit).drop("part").collect()
    assert sorted(map(tuple, got)) == by_hand(rows, size, percent)


def test_odd_rows(spark):
    same = "these made up words are the same in every row"
    rows = [(5, same), (5, same), (5, "something else entirely for the same id"), (None, same), (9, same), (None, None)]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(5, 5), (5, 5), (5, 5), (9, 5), (None, None), (None, None)]
    assert near_copy_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_meetings_hold_each_set_of_texts_once(spark):
    """Many shared shingles of the same texts cost one meeting, and texts too unlike in size cost none."""
    sizes = {1: 100, 2: 90, 3: 89, 4: 81, 5: 500, 6: 600}
    shared = [(1, 2)] * 50 + [(1, 2, 4)] * 50 + [(1, 3), (5, 6), (1, 5), (2, 1, 6), (3,)]
    rows = [(shingle, doc, sizes[doc]) for shingle, docs in enumerate(shared) for doc in docs]
    met = meetings(spark.createDataFrame(rows, "shingle bigint, doc_id bigint, n bigint").repartition(3), 90).collect()
    groups = {}
    for row in met:
        groups.setdefault(row["meeting"], []).append(row["doc_id"])
    assert sorted(map(sorted, groups.values())) == [[1, 2], [1, 2, 4]]


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200 + i, 200 + rng.randrange(i)) for i in range(1, 50)]
    rng.shuffle(chain)
    got = components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in got} == {i: i // 100 * 100 for i in [*range(1, 41), *range(101, 130), *range(201, 250)]}
    assert len(got) == 40 + 29 + 49
