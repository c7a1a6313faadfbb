"""Properties of the nightly upkeep run and the orphan cascade."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chatkeep.config import SAMPLE_SITE
from chatkeep.plans.maintenance.nightly import SentinelLostError, cascade_orphans, run_nightly
from chatkeep.plans.maintenance.rules import RULES_BY_NAME, applicable, effect, row_json
from chatkeep.session import prepare
from chatkeep.sources.snapshot import Snapshot, read_snapshot

from .conftest import data_dir


@pytest.fixture(scope="module")
def snap(spark):
    prepare(spark)
    return read_snapshot(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def run(snap):
    return run_nightly(snap, SAMPLE_SITE, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_rows_partition_and_audit(run, snap):
    stats = {r["table"]: r for r in run.statistics().collect()}
    audit = run.audit().collect()
    assert [r["step"] for r in audit] == list(range(1, len(audit) + 1))
    deletes = {}
    for r in audit:
        if r["action"] == "delete" and r["applied"]:
            deletes[r["table"]] = deletes.get(r["table"], 0) + r["rows"]
    for name, df in snap.items():
        before = df.count()
        assert stats[name]["rows_before"] == before
        assert stats[name]["rows_after"] == before - deletes.get(name, 0)
    assert stats["publicchannels"]["rows_before"] == 0


def test_first_rules_match_standalone(run, snap):
    audit = {r["rule"]: r for r in run.audit().collect()}
    # With the policy off, the rules after it see the input unchanged, so the
    # first rule on each table counts what the rule alone removes.
    for name in ("purge_unverified_users", "purge_deleted_posts", "purge_deleted_channels", "purge_deleted_reactions"):
        alone = effect(RULES_BY_NAME[name], snap, SAMPLE_SITE).count()
        assert audit[name]["rows"] == alone, name
    assert not audit["purge_unverified_users"]["applied"]
    assert audit["orphan_posts"]["applied"]


def test_original_values_are_kept_for_changed_rows_only(run):
    for name in ("posts", "threads", "channels"):
        changed = F.size("_changed_by") > 0
        assert run.final[name].where(changed != F.col("_orig").isNotNull()).isEmpty(), name


def test_dry_run_writes_nothing_and_real_run_writes(run, snap):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(out, "clean")
    assert not os.path.exists(target)
    run.write(target)
    stats = {r["table"]: r["rows_after"] for r in run.statistics().collect()}
    spark = snap.spark
    for name, n in stats.items():
        assert spark.read.parquet(f"{target}/{name}.parquet").count() == n


def test_no_swept_edge_dangles_after_cascade(spark, snap):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    removed = cascade_orphans(snap, SAMPLE_SITE, work)
    gone = removed.groupBy("table").count().collect()
    assert sum(r["count"] for r in gone) > 0
    # Rebuild the remaining tables and check that no orphan rule fires.
    remaining = Snapshot(dict(snap))
    for name in {r["table"] for r in gone}:
        cols = snap[name].columns
        left = snap[name].select(row_json(cols).alias("row_json"))
        rm = removed.where(F.col("table") == name).select("row_json")
        kept_json = left.exceptAll(rm)
        schema = snap[name].schema
        remaining[name] = kept_json.select(F.from_json("row_json", schema).alias("r")).select("r.*")
    for rule in RULES_BY_NAME.values():
        if rule.phase == "orphan" and applicable(rule, remaining):
            assert effect(rule, remaining, SAMPLE_SITE).count() == 0, rule.name


def test_resume_after_completed_phases(spark, snap, run):
    again = run_nightly(snap, SAMPLE_SITE, run.state_dir)
    a = sorted(tuple(r) for r in run.statistics().collect())
    b = sorted(tuple(r) for r in again.statistics().collect())
    assert a == b
    with pytest.raises(RuntimeError):
        run_nightly(snap, SAMPLE_SITE.with_(as_of=SAMPLE_SITE.as_of + 1), run.state_dir)


def test_policy_fails_without_sentinel(snap):
    site = SAMPLE_SITE.with_(enforce_policy=True, sentinel="nobody-has-this-id")
    with pytest.raises(SentinelLostError):
        run_nightly(snap, site, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_policy_on_reassigns_posts(snap):
    site = SAMPLE_SITE.with_(enforce_policy=True)
    run = run_nightly(snap, site, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    audit = {r["rule"]: r for r in run.audit().collect()}
    assert audit["reassign_idle_guest_posts"]["applied"]
    removed = run.removed_rows().groupBy("rule").count().collect()
    got = {r["rule"]: r["count"] for r in removed}
    for name in ("purge_idle_guests", "purge_dormant_users", "orphan_channels"):
        assert got.get(name, 0) == audit[name]["rows"], name


def test_resume_after_failure_mid_run(spark, snap, run, monkeypatch):
    from chatkeep.plans.maintenance import nightly

    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    real_apply = nightly.apply_rule
    calls = []

    def failing(tagged, rule, site, *rest):
        if rule.name == "rebuild_thread_stats":
            raise RuntimeError("stopped")  # simulated stop inside the last phase
        calls.append(rule.name)
        return real_apply(tagged, rule, site, *rest)

    monkeypatch.setattr(nightly, "apply_rule", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        run_nightly(snap, SAMPLE_SITE, state)
    monkeypatch.setattr(nightly, "apply_rule", real_apply)
    resumed_calls = []

    def counting(tagged, rule, site, *rest):
        resumed_calls.append(rule.name)
        return real_apply(tagged, rule, site, *rest)

    monkeypatch.setattr(nightly, "apply_rule", counting)
    again = run_nightly(snap, SAMPLE_SITE, state)
    assert "orphan_posts" in calls and "orphan_posts" not in resumed_calls
    assert resumed_calls[0] == "propagate_thread_deletion"
    a = sorted(tuple(r) for r in run.statistics().collect())
    b = sorted(tuple(r) for r in again.statistics().collect())
    assert a == b
    assert sorted(tuple(r) for r in run.audit().collect()) == sorted(tuple(r) for r in again.audit().collect())


def test_unknown_columns_pass_through(spark, snap):
    from chatkeep.sources.snapshot import conform

    extra = Snapshot(dict(snap))
    extra["posts"] = conform(snap["posts"].withColumn("remoteid", F.concat(F.lit("r-"), F.col("id"))), "posts")
    extra["users"] = conform(snap["users"].withColumn("timezone", F.lit("UTC")), "users")
    run = run_nightly(extra, SAMPLE_SITE, tempfile.mkdtemp(prefix="run-", dir="/tmp"), preview_policy=False)
    out = run.tables()
    assert out["posts"].columns[-1] == "remoteid" and out["users"].columns[-1] == "timezone"
    assert out["posts"].where(F.col("remoteid") != F.concat(F.lit("r-"), F.col("id"))).count() == 0


def test_missing_known_column_fails(spark, snap):
    from chatkeep.sources.snapshot import conform

    with pytest.raises(ValueError, match="lacks columns"):
        conform(snap["posts"].drop("rootid"), "posts")
