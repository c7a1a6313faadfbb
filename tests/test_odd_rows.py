"""Jobs without expected-result SQL still hold their invariants on the
snapshot with NULLs, repeated rows and repeated keys."""

import json

from pyspark.sql import functions as F

from chatkeep import entrypoints

from .conftest import data_dir


def test_jobs_on_odd_rows(spark):
    folder = data_dir("odd")
    approx = entrypoints.approx_channel_window_counts(spark, folder).collect()
    exact = {r["channelid"]: r for r in entrypoints.channel_window_counts(spark, folder).collect()}
    assert sorted(r["channelid"] for r in approx) == sorted(exact)
    for r in approx:
        for w in ("cutoff", "month", "week", "day"):
            assert r[f"{w}_posts"] == exact[r["channelid"]][f"{w}_posts"]
            assert 0 <= r[f"{w}_users"] <= r[f"{w}_posts"]

    lines = entrypoints.report_lines(spark, folder)
    assert lines.where(F.col("line").isNull()).count() == 0

    badges = entrypoints.badge_assignments(spark, folder).collect()
    assert [r["position"] for r in badges] == list(range(1, len(badges) + 1))
    assert all(r["user_ids"] == sorted(set(r["user_ids"])) for r in badges)

    daily = entrypoints.daily_stats_reports(spark, folder)
    assert daily.where(F.col("value").isNull()).count() == 0
    assert daily.groupBy("report", "label", "measure").count().where("count > 1").count() == 0

    audit = entrypoints.maintenance_audit(spark, folder).collect()
    assert all(r["rows"] >= 0 for r in audit)
    removed = entrypoints.removed_rows(spark, folder).collect()
    by_rule = {}
    for r in removed:
        by_rule[r["rule"]] = by_rule.get(r["rule"], 0) + 1
        json.loads(r["row_json"])
    for r in audit:
        if r["rule"] in by_rule:
            assert by_rule[r["rule"]] == r["rows"]

    cascade = entrypoints.orphan_cascade_fixpoint(spark, folder)
    assert cascade.where(F.col("row_json").isNull()).count() == 0
