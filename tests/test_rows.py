"""Row edits: NULL predicates edit nothing; kept and removed partition the input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatkeep.operators import delete_where, update_from, update_where

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(values, max_size=10))
def test_delete_partitions_input(spark, rows):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, v int")
    kept, removed = delete_where(df, F.col("v") > 0)
    k = {r["i"] for r in kept.collect()}
    r = {r["i"] for r in removed.collect()}
    assert k | r == set(range(len(rows))) and not k & r
    assert r == {i for i, v in enumerate(rows) if v is not None and v > 0}


def test_update_where_reports_only_real_changes(spark):
    df = spark.createDataFrame([(1, 5, "a"), (2, None, "b"), (3, 0, "c"), (4, 7, "d")], "i int, v int, s string")
    new, changed = update_where(df, F.col("v") >= 0, {"v": F.lit(0), "s": F.col("s")})
    assert sorted(r["i"] for r in changed.collect()) == [1, 4]
    assert {r["i"]: r["v"] for r in new.collect()} == {1: 0, 2: None, 3: 0, 4: 0}


def test_update_from_keeps_unmatched(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, n int")
    src = spark.createDataFrame([("a", 10), ("c", 30)], "k string, m int")
    new, changed = update_from(df, src, "k", F.col("m") > F.coalesce(F.col("n"), F.lit(0)), {"n": F.col("m")})
    assert {r["k"]: r["n"] for r in new.collect()} == {"a": 10, "b": 2, "c": 30}
    assert sorted(r["k"] for r in changed.collect()) == ["a", "c"]
    assert new.columns == df.columns


def test_sweep_orphans_two_edges_and_guard(spark):
    from chatkeep.operators import sweep_orphans

    child = spark.createDataFrame(
        [("p1", "c1", "u1"), ("p2", "gone", "u1"), ("p3", None, "gone"), ("p4", "c1", None), ("p5", "gone", "u1")],
        "id string, channelid string, userid string",
    )
    channels = spark.createDataFrame([("c1",)], "id string")
    users = spark.createDataFrame([("u1",)], "id string")
    kept, removed = sweep_orphans(child, [("channelid", channels, "id"), ("userid", users, "id")])
    assert sorted(r["id"] for r in removed.collect()) == ["p2", "p3", "p5"]
    assert sorted(r["id"] for r in kept.collect()) == ["p1", "p4"]
    kept, removed = sweep_orphans(child, [("channelid", channels, "id")], guard=F.col("id") != "p5")
    assert sorted(r["id"] for r in removed.collect()) == ["p2"]
