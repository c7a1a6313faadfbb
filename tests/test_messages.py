"""The reports that settings list, as messages."""

import json

import pytest

from chatkeep import entrypoints
from chatkeep.__main__ import main
from chatkeep.config import SAMPLE_SITE, read_site
from chatkeep.plans.messages import configured_reports
from chatkeep.sources.snapshot import Snapshot, read_snapshot

from .conftest import data_dir
from .rows import table


def test_bodies_follow_the_reports(spark):
    folder = data_dir("sf0.01")
    rows = entrypoints.configured_reports(spark, folder).orderBy("position").collect()
    assert [(r.position, r.report, r.failed) for r in rows] == [
        (1, "channel_activity", False), (2, "user_activity_matrix", False), (3, "posting_summary", False), (4, "top_reacted_posts", False),
    ]
    assert [r.marker for r in rows] == ["``AUTODELETE-WEEK``"] * 3 + ["``AUTODELETE-MONTH``"]
    orders = [lambda r: (-r.cutoff_posts, r.channelid), None, None, lambda r: (-r.cnt, r.postid)]
    for row, order in zip(rows, orders):
        found = getattr(entrypoints, row.report)(spark, folder).collect()
        if order:
            found.sort(key=order)
        assert row.body == "\n".join("".join(f"|{x}" for x in r) + "|" for r in found)
        assert row.body


def test_one_failure_stays_contained(spark):
    snap = read_snapshot(spark, data_dir("sf0.001"), ["posts", "channels"])
    site = SAMPLE_SITE.with_(daily_reports=("no_such_report", "top_reacted_posts", "posting_summary", "posting_summary"), week=False)
    rows = configured_reports(spark, snap, site).orderBy("position").collect()
    assert [r.failed for r in rows] == [True, True, False, False]
    assert [r.marker for r in rows] == ["``AUTODELETE-DAY``"] * 2 + ["``AUTODELETE-WEEK``"] * 2
    assert "no_such_report" in rows[0].body
    assert rows[2].body == rows[3].body != ""


def test_no_rows_and_no_reports(spark):
    snap = Snapshot({name: table(spark, name, []) for name in ("posts", "channels", "teams")})
    site = SAMPLE_SITE.with_(daily_reports=("channel_activity", "channel_activity_totals"), week=False)
    assert [r.body for r in configured_reports(spark, snap, site).orderBy("position").collect()] == ["", "|0|0|0|0|"]
    assert configured_reports(spark, snap, site.with_(daily_reports=())).count() == 0


def test_settings_file(spark, tmp_path):
    settings = tmp_path / "site.json"
    settings.write_text(json.dumps({"daily_reports": ["posting_summary"], "week": False, "as_of": "2025-06-01T00:00:00"}))
    out = tmp_path / "messages"
    assert main(["messages", data_dir("sf0.001"), "--site", str(settings), "--output", str(out)]) == 0
    (row,) = spark.read.json(str(out)).collect()
    assert row.text.startswith("``AUTODELETE-WEEK``\n|24 hours|")
    settings.write_text('{"dayly_reports": []}')
    with pytest.raises(ValueError, match="dayly_reports"):
        read_site(str(settings))


def test_broken_module_leaves_an_error_row(spark):
    snap = read_snapshot(spark, data_dir("sf0.001"), ["users", "userstatus", "sessions", "posts", "channels"])
    from chatkeep.plans.reports import report_rows

    rows = report_rows(snap, SAMPLE_SITE, weekly=True)
    assert {r.report for r in rows.where("label = 'ERROR'").collect()} == {"channel_activity", "top_reacted_posts"}
    assert rows.where("report = 'user_activity'").count() == 20
