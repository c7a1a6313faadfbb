"""Snapshots published as a whole, the archive of deleted posts, and key sets."""

import pytest
from pyspark.sql import functions as F

from chatkeep import entrypoints
from chatkeep.config import SAMPLE_SITE
from chatkeep.operators import keysets
from chatkeep.plans.maintenance.nightly import NightlyRun
from chatkeep.sources.publish import publish, published_folder
from chatkeep.sources.snapshot import read_snapshot, read_table

from .conftest import data_dir


def test_a_stop_between_tables_leaves_the_old_snapshot(spark, tmp_path):
    root = str(tmp_path / "out")
    teams, channels = (read_table(spark, data_dir("sf0.001"), t) for t in ("teams", "channels"))

    def write(n, stop=False):
        def run(folder):
            teams.limit(n).write.parquet(f"{folder}/teams.parquet")
            if stop:
                raise RuntimeError("stopped")
            channels.limit(n).write.parquet(f"{folder}/channels.parquet")

        return run

    with pytest.raises(RuntimeError, match="stopped"):
        publish(spark, root, write(1, stop=True))
    assert published_folder(spark, root) == root  # nothing yet
    publish(spark, root, write(2))
    with pytest.raises(RuntimeError, match="stopped"):
        publish(spark, root, write(3, stop=True))
    assert {name: df.count() for name, df in read_snapshot(spark, root, ["teams", "channels"]).items()} == {"teams": 2, "channels": 2}
    last = publish(spark, root, write(3))
    assert published_folder(spark, root + "/") == last
    assert read_table(spark, root, "channels").count() == 3


def test_deleted_posts_are_archived_once(spark, tmp_path, monkeypatch):
    folder, archive, out = data_dir("sf0.001"), str(tmp_path / "archive"), str(tmp_path / "clean")
    site = SAMPLE_SITE.with_(dry_run=False, enforce_policy=True, archive_dir=archive, extra={"output_dir": out})
    real = NightlyRun.write

    def stopping(run, target):
        raise RuntimeError("stopped")

    monkeypatch.setattr(NightlyRun, "write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):  # after the archive, before any table
        entrypoints.nightly_maintenance(spark, folder, site)
    monkeypatch.setattr(NightlyRun, "write", real)
    entrypoints.nightly_maintenance(spark, folder, site)
    entrypoints.nightly_maintenance(spark, folder, site)

    held = spark.read.parquet(archive)
    before, after = read_table(spark, folder, "posts"), read_table(spark, out, "posts")
    ids = held.select("postid").union(after.select("id"))
    assert held.count() > 0
    assert ids.count() == ids.distinct().count() == before.count()
    assert ids.exceptAll(before.select("id")).count() == 0
    assert {r.rule for r in held.select("rule").distinct().collect()} <= {"purge_deleted_posts", "orphan_posts", "orphan_replies"}
    # Copied from the input, though the policy hands posts of idle accounts to the archive account.
    copied = ["userid", "channelid", "rootid", "createat", "deleteat", "message"]
    assert held.select("postid", *copied).exceptAll(before.select("id", *copied)).count() == 0

    users, channels, teams = (read_table(spark, folder, t) for t in ("users", "channels", "teams"))
    names = {r.id: r.username for r in users.collect()}
    places = {r.id: (r.name, r.teamid) for r in channels.collect()}
    team = {r.id: r.name for r in teams.collect()}
    for r in held.collect():
        channel, teamid = places.get(r.channelid, (None, None))
        assert (r.username, r.channel, r.team) == (names.get(r.userid), channel, team.get(teamid))


@pytest.mark.parametrize("bits", [1 << 15, 1 << 29])
def test_changes_reach_their_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(keysets, "MOST_BITS", bits)
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("id"), F.lit("text").alias("wide"), F.lit(1).alias("n"))
    changes = spark.range(0, 100_000, 10).select(F.col("id").cast("string").alias("key"), (F.col("id") % 20 == 0).alias("gone"), F.struct(F.lit(None).cast("int").alias("n")).alias("new"))
    out = keysets.with_changes(rows, "id", changes)
    assert out.columns == ["id", "wide", "n"]
    got = out.groupBy(F.col("id").cast("long") % 20, "n").count().collect()
    assert {(r[0], r.n, r["count"]) for r in got} == {(10, None, 5000), *((k, 1, 5000) for k in range(20) if k % 10)}
    found = keysets.rows_with(rows, "id", changes.select("key", "gone"))
    assert found.count() == 10_000


def test_rows_without_the_keys_are_not_joined(spark):
    rows = spark.range(100_000).toDF("id")
    keys = spark.range(1000).toDF("key")
    assert keysets.flag_keys(rows, "id", keys, "may").where("may").count() < 6000
    assert keysets.flag_keys(rows, "id", keys.limit(0), "may").where("may").count() == 0
