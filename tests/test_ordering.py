"""The distributed ranking helpers against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from arledger.functions.ordering import global_rank, rank_within


def test_ranks_with_a_hot_group_and_null_keys(spark):
    # Made-up rows: a third of them in group 1, some with a null group.
    df = spark.range(0, 3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("id") % 40).alias("g"),
        ((F.col("id") * 7919) % 97).alias("v"),
    )
    rows = [(r.id, r.g, r.v) for r in df.collect()]
    by_value = sorted(rows, key=lambda r: (-r[2], r[0]))
    expect_global = {r[0]: i for i, r in enumerate(by_value, 1)}
    got_global = {r.id: r["rank"] for r in global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    assert got_global == expect_global
    expect_group, seen = {}, {}
    for r in sorted(rows, key=lambda r: (-r[2], r[0])):
        seen[r[1]] = seen.get(r[1], 0) + 1
        expect_group[r[0]] = seen[r[1]]
    got_group = {r.id: r["rank"] for r in rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    assert got_group == expect_group


def test_large_and_small_groups_are_ranked_alike(spark):
    rows = [(i, i % 7 if i % 3 else None) for i in range(200)] + [(1000 + i, 99) for i in range(150)]
    frame = spark.createDataFrame(rows, "n int, k int").repartition(5)
    want = {(n, k): sorted(m for m, j in rows if j == k).index(n) + 1 for n, k in rows}
    for large in (0, 60, 1000):
        got = rank_within(frame, ["k"], [F.col("n").asc()], "r", large).collect()
        assert {(r.n, r.k): r.r for r in got} == want and len(got) == len(rows)
