"""Edge cases of the jobs on small hand-made tables."""

import pytest

from chatkeep.config import SAMPLE_SITE, Site
from chatkeep.functions.timewin import ago, to_ms
from chatkeep.operators import with_dangling
from chatkeep.plans import activity, channels, files
from chatkeep.plans.maintenance.rules import effect
from chatkeep.session import prepare

from .rows import AS_OF, DAY, post, snapshot, table

SITE = Site(as_of=AS_OF, sentinel="arch", bot_user="bot", managed_team="tm")


@pytest.fixture(autouse=True)
def _conf(spark):
    prepare(spark)


def ids(df, col="id"):
    return sorted(r[col] for r in df.select(col).collect())


def test_calendar_month_clamps_day():
    assert ago(to_ms("2024-03-31T00:00:00"), months=1) == to_ms("2024-02-29T00:00:00")
    assert ago(to_ms("2025-07-01T00:00:00"), months=6) == to_ms("2025-01-01T00:00:00")


def test_not_in_semantics(spark):
    child = spark.createDataFrame([("a",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "id string")
    with_null = spark.createDataFrame([("a",), (None,)], "id string")
    empty = spark.createDataFrame([], "id string")

    def flags(p):
        out = with_dangling(child, "k", p, "id", "d").collect()
        return {r["k"]: r["d"] for r in out}

    assert flags(parent) == {"a": False, "x": True, None: False}
    assert flags(with_null) == {"a": False, "x": False, None: False}
    assert flags(empty) == {"a": True, "x": True, None: True}


def test_orphan_posts_two_edges(spark):
    s = snapshot(
        spark,
        posts=[post("p1", channelid=None, userid="gone"), post("p2"), post("p3", channelid=None)],
        channels=[{"id": "c1", "type": "O"}],
        users=[{"id": "u1"}],
    )
    assert ids(effect("orphan_posts", s, SITE)) == ["p1"]


def test_orphan_replies_single_pass(spark):
    s = snapshot(spark, posts=[post("r1", rootid="gone"), post("r2", rootid="r1"), post("p3")])
    assert ids(effect("orphan_replies", s, SITE)) == ["r1"]


def test_tombstone_grace_period(spark):
    s = snapshot(spark, posts=[post("a", deleteat=AS_OF - 13 * DAY), post("b", deleteat=AS_OF - 15 * DAY), post("c")])
    assert ids(effect("purge_deleted_posts", s, SITE)) == ["b"]


def test_day_markers_and_pins(spark):
    old36h = AS_OF - 36 * 3_600_000
    s = snapshot(
        spark,
        posts=[
            post("prefix", message="``AUTODELETE-DAY`` hi", createat=old36h),
            post("prop", props='{"somecleaner_autodelete":"day"}', createat=old36h),
            post("pinned", message="``AUTODELETE-DAY`` hi", createat=AS_OF - 10 * DAY, ispinned=True),
            post("botmonth", message="``BOT-AUTODELETE-MONTH`` x", createat=AS_OF - 400 * DAY),
            post("lower", message="``autodelete-week`` x", createat=AS_OF - 400 * DAY),
            post("nullprop", props='{"somecleaner_autodelete":null}', createat=AS_OF - 40 * DAY),
            post("dup", props='{"somecleaner_autodelete":"x","somecleaner_autodelete":"day"}', createat=old36h),
        ],
    )
    out = {r["id"]: r["rule"] for r in effect("expire_marked_messages", s, SITE).collect()}
    assert out == {"prop": "prop_day", "nullprop": "prop_month", "dup": "prop_day"}
    now = (AS_OF // 1000) * 1000
    row = effect("expire_marked_messages", s, SITE).where("id = 'prop'").first()
    assert row["deleteat"] == now and row["updateat"] == now


def test_pinned_system_message_expires(spark):
    s = snapshot(
        spark,
        posts=[
            post("j", type="system_join_channel", ispinned=True),
            post("add_bot", type="system_add_to_channel", props='{"userId":"bot"}'),
            post("add_other", type="system_add_to_channel", props='{"userId":"someone"}'),
            post("gone", type="system_join_channel", deleteat=5),
        ],
    )
    assert ids(effect("expire_system_messages", s, SITE)) == ["add_bot", "j"]


def test_empty_channel_counters_become_zero(spark):
    s = snapshot(
        spark,
        channels=[{"id": "c9", "type": "O", "totalmsgcount": 5, "totalmsgcountroot": None, "lastpostat": 7, "lastrootpostat": 3}],
        posts=[post("p1", channelid="c1")],
    )
    counts = effect("rebuild_channel_counts", s, SITE).first()
    assert (counts["totalmsgcount"], counts["totalmsgcountroot"]) == (0, 0)
    last = effect("rebuild_channel_last_post", s, SITE).first()
    assert (last["lastpostat"], last["lastrootpostat"]) == (0, 0)


def test_clamp_keeps_null(spark):
    s = snapshot(
        spark,
        channelmembers=[
            {"channelid": "c1", "userid": "u1", "msgcount": None, "msgcountroot": 9, "lastviewedat": 1},
            {"channelid": "c1", "userid": "u2", "msgcount": 1, "msgcountroot": 1, "lastviewedat": 1},
        ],
        channels=[{"id": "c1", "totalmsgcount": 3, "totalmsgcountroot": 2, "lastpostat": 10}],
    )
    rows = effect("clamp_member_counters", s, SITE).collect()
    assert len(rows) == 1 and rows[0]["msgcount"] is None and rows[0]["msgcountroot"] == 2


def test_strip_prop_keeps_other_types(spark):
    import json

    s = snapshot(
        spark,
        posts=[
            post("a", props='{"disable_group_highlight":true,"n":{"x":[1,2.5]},"z":null,"s":"q","b":false}'),
            post("b", props='{"other":1}'),
            post("c", props="not json"),
            post("d", props='{"disable_group_highlight":null}'),
        ],
    )
    out = {r["id"]: json.loads(r["props"]) for r in effect("strip_post_prop", s, SITE).collect()}
    assert out == {"a": {"n": {"x": [1, 2.5]}, "z": None, "s": "q", "b": False}, "d": {}}


def test_last_activity_defaults_to_update(spark):
    s = snapshot(spark, users=[{"id": "u1", "updateat": 42}], userstatus=[], sessions=[{"userid": "u1", "lastactivityat": None}])
    row = activity.user_last_activity(s["users"], s["userstatus"], s["sessions"]).first()
    assert row["lastactivity"] == 42


def test_top_k_drops_teamless_after_limit(spark):
    s = snapshot(
        spark,
        reactions=[{"postid": "p1"}] * 3 + [{"postid": "p2"}] * 2 + [{"postid": "p3"}],
        posts=[post("p1", channelid="c0"), post("p2"), post("p3")],
        channels=[{"id": "c0", "type": "O", "teamid": "gone", "name": "x"}, {"id": "c1", "type": "O", "teamid": "t1", "name": "y"}],
        teams=[{"id": "t1", "name": "team"}],
    )
    out = channels.top_reacted_posts(s["reactions"], s["posts"], s["channels"], s["teams"], AS_OF, "https://h", k=2)
    assert [r["postid"] for r in out.collect()] == ["p2"]


def test_file_guard_and_directories(spark):
    referenced = spark.createDataFrame([("keep/x",)], "path string")
    small = table(spark, "storagefiles", [{"path": "a", "is_dir": False}, {"path": "b", "is_dir": False}])
    with pytest.raises(files.InventoryGuardError):
        files.orphan_files(small, referenced).collect()
    inv = table(
        spark,
        "storagefiles",
        [
            {"path": "a/b/x", "is_dir": False},
            {"path": "keep/x", "is_dir": False},
            {"path": "./root.txt", "is_dir": False},
            {"path": "e/", "is_dir": True},
        ],
    )
    dirs = [(r["path"], r["depth"]) for r in files.empty_directories(inv, referenced).collect()]
    assert dirs == [("a/b", 2), ("a", 1), ("e", 1)]
    assert ids(files.orphan_files(inv, referenced), "path") == ["a/b/x", "root.txt"]


def test_approx_counts_within_bounds(spark):
    from .conftest import data_dir
    from chatkeep.sources.snapshot import read_snapshot

    s = read_snapshot(spark, data_dir("sf0.01"), ["posts", "channels", "teams"])
    site = SAMPLE_SITE
    exact = {r["channelid"]: r for r in channels.channel_window_counts(s["posts"], s["channels"], s["teams"], site.as_of, site.cutoff).collect()}
    approx = channels.approx_channel_window_counts(s["posts"], s["channels"], s["teams"], site.as_of, site.cutoff).collect()
    assert sorted(exact) == sorted(r["channelid"] for r in approx)
    errors = []
    for r in approx:
        e = exact[r["channelid"]]
        for w in ("cutoff", "month", "week", "day"):
            assert r[f"{w}_posts"] == e[f"{w}_posts"]
            assert 0 <= r[f"{w}_users"] <= r[f"{w}_posts"]
            assert (r[f"{w}_users"] == 0) == (e[f"{w}_users"] == 0)
            if e[f"{w}_users"]:
                errors.append(abs(r[f"{w}_users"] - e[f"{w}_users"]) / e[f"{w}_users"])
    errors.sort()
    assert errors[int(0.95 * len(errors))] <= 0.05
    summary = {r["period"]: r for r in activity.posting_summary(s["posts"], site.as_of, site.cutoff).collect()}
    for r in activity.approx_posting_summary(s["posts"], site.as_of, site.cutoff).collect():
        e = summary[r["period"]]
        assert r["posts"] == e["posts"] and r["users"] <= r["posts"]
        assert abs(r["users"] - e["users"]) <= 0.03 * e["users"]


def test_failing_report_module_does_not_stop_others(spark):
    import os
    import tempfile

    from .conftest import data_dir
    from chatkeep.plans.reports import run_reports
    from chatkeep.sources.snapshot import read_snapshot

    s = read_snapshot(spark, data_dir("sf0.001"), ["users", "userstatus", "sessions", "posts", "channels", "teams"])
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reports")
    status = run_reports(s, SAMPLE_SITE, out, weekly=True)  # no reactions table: the weekly module fails
    assert status == {"channel_activity": "ok", "user_activity": "ok", "top_reacted_posts": "error"}
    first = spark.read.text(f"{out}/channel_activity").first()["value"]
    assert first.startswith("``AUTODELETE-WEEK`` ")
    err = spark.read.text(f"{out}/top_reacted_posts-error").first()["value"]
    assert err.startswith("``AUTODELETE-DAY`` The report")


def test_report_lines_numbered_per_report(spark):
    from .conftest import data_dir
    from chatkeep import entrypoints

    rows = entrypoints.report_lines(spark, data_dir("sf0.01")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["report"], []).append((r["line_no"], r["line"]))
    assert set(by) == {"channel_activity", "user_activity", "top_reacted_posts"}
    for name, lines in by.items():
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
    assert by["user_activity"][0][1].startswith("``AUTODELETE-WEEK`` #user_activity")
    assert by["top_reacted_posts"][0][1].startswith("``AUTODELETE-MONTH`` ")
    assert by["channel_activity"][-1][1].startswith("||**All channels**|")
    assert len(by["user_activity"]) == 4 + 5


def test_thread_stats_compare_parsed_participants(spark):
    s = snapshot(
        spark,
        threads=[
            {"postid": "r1", "replycount": 2, "participants": ' [ "u1" ,"u2"] '},
            {"postid": "r2", "replycount": 1, "participants": '["u2","u1"]'},
            {"postid": "r3", "replycount": None, "participants": "not json"},
            {"postid": "r4", "replycount": 1, "participants": None},
            {"postid": "r5", "replycount": 1, "participants": '{"u1": 1}'},
        ],
        posts=[
            post("a", rootid="r1", userid="u2"), post("b", rootid="r1", userid="u1"),
            post("c", rootid="r2", userid="u1"), post("d", rootid="r2", userid="u2"),
            post("e", rootid="r3"), post("f", rootid="r4"), post("g", rootid="r5"),
        ],
    )
    out = {r["postid"]: (r["replycount"], r["participants"]) for r in effect("rebuild_thread_stats", s, SITE).collect()}
    assert out == {"r2": (2, '["u1","u2"]'), "r3": (1, '["u1"]'), "r5": (1, '["u1"]')}


def test_guard_counts_distinct_paths_and_needs_references(spark):
    referenced = spark.createDataFrame([("keep/x",)], "path string")
    repeated = table(spark, "storagefiles", [{"path": "a", "is_dir": False}] * 5 + [{"path": "./a", "is_dir": False}, {"path": "b", "is_dir": False}])
    with pytest.raises(files.InventoryGuardError):
        files.orphan_files(repeated, referenced).collect()
    enough = table(spark, "storagefiles", [{"path": p, "is_dir": False} for p in ("a", "b", "c")])
    assert ids(files.orphan_files(enough, referenced), "path") == ["a", "b", "c"]
    nothing = spark.createDataFrame([], "path string")
    with pytest.raises(files.InventoryGuardError):
        files.orphan_files(enough, nothing).collect()


def test_badge_members_equal_badge_lists(spark):
    from .conftest import data_dir
    from chatkeep import entrypoints

    folder = data_dir("sf0.01")
    long_form = {(r["slot"], r["userid"]) for r in entrypoints.badge_members(spark, folder).collect()}
    lists = {(r["slot"], u) for r in entrypoints.badge_assignments(spark, folder).collect() for u in r["user_ids"]}
    assert long_form == lists
