"""Line removal against plain Python and SQL."""

from __future__ import annotations

import random

import pytest

from arledger.llm import line_dedup
from tests.conftest import sf_root
from tests.oracle import assert_same

BLANKS = " \t\n\x0b\f\r"
DOCS = "doc_id bigint, text string, key string, line string, doc int, kept int"


def plain(docs, least_chars, least_docs):
    """(doc_id, n_lines, n_dropped, text) of each row."""
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= least_chars:
                holders.setdefault(fold(line), set()).add(-1 if i is None else i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(fold(x), ())) < least_docs or (-1 if i is None else i) == max(holders[fold(x)])]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shuffle", [1, 40])
def test_against_plain_python(spark, shuffle):
    rng = random.Random(shuffle)
    pool = ["", " ", "\t", "short", "a menu of links", "A MENU of links ", "é" * 6, "É" * 6, "a notice\r", *(f"line {i}" for i in range(30))]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(300)]
    docs += [(None, "a menu of links\nx"), (None, None), (7, docs[7][1]), (7, "a menu of links"), (500, "a menu of links\n" * 3), (501, "one line " * 50_000)]
    docs += [(i, "everywhere the same line") for i in range(600, 900)]
    frame = spark.createDataFrame([(i, t, "k", "l", 1, 2) for i, t in docs], DOCS).repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
    try:
        rows = line_dedup.drop_repeated_lines(frame, least_chars=6, least_docs=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows), key=str) == plain(docs, 6, 5)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_sql(spark):
    assert_same(line_dedup.line_dedup(spark, sf_root("sf0.01")), line_dedup.LINE_DEDUP_SQL, sf_root("sf0.01"))
