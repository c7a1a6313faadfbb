"""Physical plans stay on the JVM and never pair rows wholesale."""

import contextlib
import io

import pytest

from chatkeep import entrypoints
from chatkeep.session import prepare

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs that return a lazy plan (the others run actions while they build).
LAZY_JOBS = [
    "user_last_activity", "users_online", "users_posted", "users_posted_public", "users_posted_private",
    "users_posted_direct", "user_activity_matrix", "posting_summary", "approx_posting_summary",
    "channel_window_counts", "approx_channel_window_counts", "channel_activity", "channel_activity_totals",
    "top_reacted_posts", "daily_stats_reports", "weekly_stats_reports", "author_totals", "author_totals_prior",
    "weekly_top_by_posts", "weekly_top_by_chars", "club_ranking", "leaderboard", "post_count_tiers",
    "club_membership_actions", "membership_badges", "badge_assignments", "badge_members", "attachment_paths", "team_icon_paths",
    "profile_image_paths", "emoji_paths", "referenced_paths", "orphan_files", "empty_directories",
    "file_reconciliation", "purge_unverified_users", "reassign_idle_guest_posts", "purge_idle_guests",
    "reassign_dormant_user_posts", "purge_dormant_users", "reassign_channel_creators", "purge_lonely_channels",
    "purge_unmanaged_channels", "purge_deleted_posts", "purge_deleted_channels", "purge_deleted_emoji",
    "purge_deleted_reactions", "orphan_channels", "orphan_private_channels", "orphan_posts", "orphan_replies",
    "orphan_threads", "orphan_reactions", "orphan_channelmembers", "orphan_status", "orphan_sessions",
    "orphan_fileinfo", "expire_system_messages", "expire_marked_messages", "propagate_thread_deletion",
    "propagate_reply_deletion", "rebuild_thread_stats", "rebuild_channel_counts", "rebuild_channel_last_post",
    "clamp_member_counters", "refresh_public_channels", "fix_promoted_guests", "strip_post_prop",
    "dangling_reference_counts",
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_pairing(spark, name):
    prepare(spark)
    df = getattr(entrypoints, name)(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_report_scan_is_pruned_and_filtered(spark):
    prepare(spark)
    df = entrypoints.channel_window_counts(spark, data_dir("sf0.001"))
    df.collect()
    plan = physical_plan(df)
    assert "ReadSchema: struct<userid:string,channelid:string,createat:bigint,deleteat:bigint>" in plan
    assert "GreaterThan(createat," in plan and "EqualTo(deleteat,0)" in plan
    assert "* HashAggregate" in plan and "codegen id" in plan
