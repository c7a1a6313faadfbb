"""The NOT IN flag equals DuckDB's NOT IN on random small tables."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from chatkeep.operators import with_dangling

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", "A", "a "]))


@settings(max_examples=25, deadline=None)
@given(child=st.lists(keys, max_size=8), parent=st.lists(keys, max_size=6), hot_rows=st.sampled_from([1, 2, 1_000_000]))
def test_matches_sql_not_in(spark, child, parent, hot_rows):
    c = spark.createDataFrame([(i, k) for i, k in enumerate(child)], "i int, k string")
    p = spark.createDataFrame([(k,) for k in parent], "id string")
    got = {r["i"]: r["d"] for r in with_dangling(c, "k", p, "id", "d", hot_rows=hot_rows).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE c (i INT, k VARCHAR)")
    con.execute("CREATE TABLE p (id VARCHAR)")
    if child:
        con.executemany("INSERT INTO c VALUES (?, ?)", list(enumerate(child)))
    if parent:
        con.executemany("INSERT INTO p VALUES (?)", [(k,) for k in parent])
    rows = con.execute("SELECT i, coalesce(k NOT IN (SELECT id FROM p), false) FROM c").fetchall()
    assert got == dict(rows)
