"""Runnable jobs: one function ``(spark, snapshot_dir) -> DataFrame`` per job.

Each reads the snapshot tables it needs from ``snapshot_dir`` (one
``<table>.parquet`` per table) with their fixed schemas and runs the job
with the parameters of :data:`chatkeep.config.SAMPLE_SITE` (pass ``site``
to use others). Results are lazy DataFrames; nothing is collected. Jobs
that cut their lineage by writing tables do so below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.config import SAMPLE_SITE, Site
from chatkeep.functions.timewin import ago
from chatkeep.operators.dangling import clear_facts
from chatkeep.plans import activity, badges, channels, files, messages, reports, retention
from chatkeep.plans.maintenance import rules as rulebook
from chatkeep.plans.maintenance.nightly import cascade_orphans, run_nightly
from chatkeep.plans.maintenance.validate import dangling_reference_counts as _dangling_counts
from chatkeep.plans.personal_data import export_personal_data
from chatkeep.schema import CHAT_TABLES, TABLE_DDL
from chatkeep.session import new_work_dir, prepare
from chatkeep.sources.publish import publish, published_folder
from chatkeep.sources.snapshot import Snapshot, read_snapshot, table_path


def load(spark: SparkSession, snapshot_dir: str, *tables: str) -> Snapshot:
    prepare(spark)
    clear_facts()
    return read_snapshot(spark, snapshot_dir, tables or CHAT_TABLES)


# ------------------------------------------------------------------ reports


def user_last_activity(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "users", "userstatus", "sessions")
    return activity.user_last_activity(s["users"], s["userstatus"], s["sessions"])


def users_online(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "users", "userstatus", "sessions")
    return activity.users_online(s["users"], s["userstatus"], s["sessions"], site.as_of, site.cutoff)


def users_posted(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts")
    return activity.users_posted(s["posts"], site.as_of, site.cutoff)


def users_posted_public(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels")
    return activity.users_posted_public(s["posts"], s["channels"], site.as_of, site.cutoff)


def users_posted_private(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels")
    return activity.users_posted_private(s["posts"], s["channels"], site.as_of, site.cutoff)


def users_posted_direct(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels")
    return activity.users_posted_direct(s["posts"], s["channels"], site.as_of, site.cutoff)


def user_activity_matrix(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "users", "userstatus", "sessions", "posts", "channels")
    return reports.activity_matrix(s, site)


def activity_history(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """How many people had posted by each day since the server's start: in a day, week, month and in all."""
    s = load(spark, snapshot_dir, "posts", "channels")
    return activity.activity_history(s["posts"], s["channels"], site.as_of, site.opened)


def member_retention(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """For each month of joining, how many of its users still wrote one, two and more months later."""
    s = load(spark, snapshot_dir, "users", "posts")
    return retention.member_retention(s["users"], s["posts"], site.as_of, site.opened)


def removal_notices(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Accounts that the retention policy removes within 30 days, with the day and the rule."""
    s = load(spark, snapshot_dir, "users", "userstatus", "sessions", "posts")
    return retention.removal_notices(s["users"], s["userstatus"], s["sessions"], s["posts"], site.as_of)


def personal_data_export(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Export all rows about each account to a new work folder; returns how many there are in each table."""
    prepare(spark)
    s = read_snapshot(spark, snapshot_dir, optional=TABLE_DDL)
    return export_personal_data(s, new_work_dir(spark, "personal-data"))


def posting_summary(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts")
    return activity.posting_summary(s["posts"], site.as_of, site.cutoff)


def approx_posting_summary(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts")
    return activity.approx_posting_summary(s["posts"], site.as_of, site.cutoff)


def channel_window_counts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels", "teams")
    return channels.channel_window_counts(s["posts"], s["channels"], s["teams"], site.as_of, site.cutoff)


def approx_channel_window_counts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels", "teams")
    return channels.approx_channel_window_counts(s["posts"], s["channels"], s["teams"], site.as_of, site.cutoff)


def channel_activity(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels", "teams")
    return reports.channel_report(s, site)[0]


def channel_activity_totals(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "channels", "teams")
    return reports.channel_report(s, site)[1]


def top_reacted_posts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "reactions", "posts", "channels", "teams")
    return reports.top_posts(s, site)


def _report_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    """The tables that reports read, as far as the folder has them: a report that lacks one fails alone."""
    prepare(spark)
    return read_snapshot(spark, snapshot_dir, (), optional=("users", "userstatus", "sessions", "posts", "channels", "teams", "reactions"))


def daily_stats_reports(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return reports.report_rows(_report_snapshot(spark, snapshot_dir), site, weekly=False)


def weekly_stats_reports(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return reports.report_rows(_report_snapshot(spark, snapshot_dir), site, weekly=True)


def configured_reports(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """The reports that the site's settings list, each as a message with the marker that lets it expire."""
    return messages.configured_reports(spark, _report_snapshot(spark, snapshot_dir), site)


def report_lines(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "users", "userstatus", "sessions", "posts", "channels", "teams", "reactions")
    return reports.report_lines(s, site, weekly=True)


# ------------------------------------------------------------------- badges


def _measures(spark: SparkSession, snapshot_dir: str, site: Site, since: int | None = None) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "users")
    return badges.author_measures(s["posts"], s["users"], site.as_of, since)


def author_totals(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return badges.author_totals(_measures(spark, snapshot_dir, site))


def author_totals_prior(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return badges.author_totals_prior(_measures(spark, snapshot_dir, site), site.banned)


def weekly_top_by_posts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return badges.weekly_top_by_posts(_measures(spark, snapshot_dir, site, ago(site.as_of, days=7)), site.banned)


def weekly_top_by_chars(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return badges.weekly_top_by_chars(_measures(spark, snapshot_dir, site, ago(site.as_of, days=7)), site.banned)


def _club(measures: DataFrame, site: Site) -> DataFrame:
    return badges.club_ranking(measures, site.club_min, site.banned, site.ignored)


def club_ranking(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return _club(_measures(spark, snapshot_dir, site), site)


def leaderboard(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    m = _measures(spark, snapshot_dir, site)
    return badges.leaderboard(_club(m, site), badges.author_totals_prior(m, site.banned))


def post_count_tiers(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    m = _measures(spark, snapshot_dir, site)
    return badges.post_count_tiers(m, _club(m, site), site)


def club_membership_actions(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    m = _measures(spark, snapshot_dir, site)
    return badges.club_membership_actions(m, _club(m, site), site.ignored)


def membership_badges(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "channelmembers")
    return badges.membership_badges(s["channelmembers"], site.membership_rules)


def static_badges(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """The badges that settings alone give: bots and fixed lists, with the holders' names."""
    return badges.static_badges(load(spark, snapshot_dir, "users")["users"], site)


def badge_assignments(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "users", "channelmembers")
    m = badges.author_measures(s["posts"], s["users"], site.as_of)
    return badges.badge_assignments(m, _club(m, site), s["channelmembers"], site)


def badge_members(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "posts", "users", "channelmembers")
    m = badges.author_measures(s["posts"], s["users"], site.as_of)
    return badges.badge_members(m, _club(m, site), s["channelmembers"], site).where(F.col("userid").isNotNull()).distinct()


# -------------------------------------------------------------------- files


def _referenced(s: Snapshot) -> DataFrame:
    return files.referenced_union(s["fileinfo"], s["teams"], s["users"], s["emoji"])


def attachment_paths(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return files.attachment_paths(load(spark, snapshot_dir, "fileinfo")["fileinfo"])


def team_icon_paths(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return files.team_icon_paths(load(spark, snapshot_dir, "teams")["teams"])


def profile_image_paths(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return files.profile_image_paths(load(spark, snapshot_dir, "users")["users"])


def emoji_paths(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return files.emoji_paths(load(spark, snapshot_dir, "emoji")["emoji"])


def referenced_paths(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "fileinfo", "teams", "users", "emoji")
    return files.referenced_paths(s["fileinfo"], s["teams"], s["users"], s["emoji"])


def orphan_files(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "storagefiles", "fileinfo", "teams", "users", "emoji")
    return files.orphan_files(
        s["storagefiles"], _referenced(s), min_files=site.min_files, protected=site.protected_prefixes
    )


def empty_directories(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "storagefiles", "fileinfo", "teams", "users", "emoji")
    return files.empty_directories(
        s["storagefiles"], _referenced(s), min_files=site.min_files, protected=site.protected_prefixes
    )


def file_reconciliation(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(spark, snapshot_dir, "storagefiles", "fileinfo", "teams", "users", "emoji")
    return files.file_reconciliation(
        s["storagefiles"], _referenced(s), min_files=site.min_files, protected=site.protected_prefixes
    )


def storage_usage(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Files, orphans and lost attachments per top folder of the file store."""
    s = load(spark, snapshot_dir, "storagefiles", "fileinfo", "teams", "users", "emoji")
    return files.storage_usage(
        s["storagefiles"], _referenced(s), files.attachment_paths(s["fileinfo"]),
        min_files=site.min_files, protected=site.protected_prefixes,
    )


# -------------------------------------------------------------------- upkeep


def rule_effect(spark: SparkSession, snapshot_dir: str, name: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """One upkeep rule alone on the snapshot: removed or changed rows."""
    rule = rulebook.RULES_BY_NAME[name]
    needed = {rule.table, *rule.reads} - ({rule.table} if rule.action == rulebook.R else set())
    s = load(spark, snapshot_dir, *sorted(needed))
    return rulebook.effect(rule, s, site)


def purge_unverified_users(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_unverified_users", site)


def reassign_idle_guest_posts(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "reassign_idle_guest_posts", site)


def purge_idle_guests(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_idle_guests", site)


def reassign_dormant_user_posts(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "reassign_dormant_user_posts", site)


def purge_dormant_users(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_dormant_users", site)


def reassign_channel_creators(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "reassign_channel_creators", site)


def purge_lonely_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_lonely_channels", site)


def purge_unmanaged_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_unmanaged_channels", site)


def purge_deleted_posts(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_deleted_posts", site)


def purge_deleted_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_deleted_channels", site)


def purge_deleted_emoji(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_deleted_emoji", site)


def purge_deleted_reactions(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "purge_deleted_reactions", site)


def orphan_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_channels", site)


def orphan_private_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_private_channels", site)


def orphan_posts(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_posts", site)


def orphan_replies(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_replies", site)


def orphan_threads(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_threads", site)


def orphan_reactions(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_reactions", site)


def orphan_channelmembers(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_channelmembers", site)


def orphan_status(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_status", site)


def orphan_sessions(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_sessions", site)


def orphan_fileinfo(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "orphan_fileinfo", site)


def expire_system_messages(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "expire_system_messages", site)


def expire_marked_messages(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "expire_marked_messages", site)


def propagate_thread_deletion(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "propagate_thread_deletion", site)


def propagate_reply_deletion(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "propagate_reply_deletion", site)


def rebuild_thread_stats(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "rebuild_thread_stats", site)


def rebuild_channel_counts(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "rebuild_channel_counts", site)


def rebuild_channel_last_post(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "rebuild_channel_last_post", site)


def clamp_member_counters(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "clamp_member_counters", site)


def refresh_public_channels(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "refresh_public_channels", site)


def fix_promoted_guests(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "fix_promoted_guests", site)


def strip_post_prop(spark, snapshot_dir, site=SAMPLE_SITE):
    return rule_effect(spark, snapshot_dir, "strip_post_prop", site)


# What each report, badge and file job returns.
JOB_DOCS: dict[str, str] = {
    "load": "Read the named snapshot tables (default: all chat tables) with their fixed schemas.",
    "user_last_activity": "Per user: the latest of presence, any session and account update (userid, lastactivity).",
    "users_online": "Users active in the last day, week, calendar month and since the cutoff (one row of counts).",
    "users_posted": "Authors whose latest post, any state and channel, falls in each trailing window.",
    "users_posted_public": "Authors whose latest post in a public channel falls in each trailing window.",
    "users_posted_private": "Authors whose latest post in a private channel falls in each trailing window.",
    "users_posted_direct": "Authors whose latest post in a direct or group channel falls in each trailing window.",
    "user_activity_matrix": "The activity report: online users and four kinds of posting authors, five rows.",
    "posting_summary": "Distinct authors and live posts in the last 24 hours, 7 days and since the cutoff.",
    "approx_posting_summary": "The posting summary with distinct authors estimated by HLL sketches.",
    "channel_window_counts": "Per public channel with a team and a live post since the cutoff: posts and distinct authors per window.",
    "approx_channel_window_counts": "Channel window counts with distinct authors estimated by HLL sketches.",
    "channel_activity": "Channel window counts of busy channels (more than min_posts since cutoff) in teams with the suffix.",
    "channel_activity_totals": "Summed post counts of the channel activity report per window.",
    "top_reacted_posts": "The k recent public posts with most reaction rows, with link and channel label.",
    "daily_stats_reports": "All numbers of the daily reports in long form (report, label, measure, value).",
    "weekly_stats_reports": "The daily report numbers plus the most-reacted posts list, in long form.",
    "author_totals": "All-time counted posts and characters per author.",
    "author_totals_prior": "Counted posts and characters as of a week ago, with the leaderboard position then.",
    "weekly_top_by_posts": "The non-banned author with most counted posts in the last 7 days.",
    "weekly_top_by_chars": "The non-banned author with most characters written in the last 7 days.",
    "club_ranking": "Ranked members of the posters' club (at least club_min counted posts, not banned or ignored).",
    "leaderboard": "The club leaderboard: rank, rank a week ago, totals, mean length and weekly growth.",
    "post_count_tiers": "One badge tier per author: medals for the top three club members, then club and general tiers.",
    "club_membership_actions": "Membership changes for the club team and channel, as (userid, action) rows.",
    "membership_badges": "Badges for members of one channel who are not in a second channel or listed as exceptions.",
    "badge_assignments": "The complete ordered badge list (position, slot, badge, user_ids).",
    "badge_members": "The badge list in long form: one (slot, userid) row per holder, for servers too large for id lists.",
    "attachment_paths": "Storage paths of attachments, thumbnails and previews recorded in fileinfo.",
    "team_icon_paths": "Storage paths of the team icons teams claim to have.",
    "profile_image_paths": "Storage paths of every account's profile image.",
    "emoji_paths": "Storage paths of custom emoji images, live and deleted variants.",
    "referenced_paths": "Every storage path some table row refers to.",
    "orphan_files": "Stored files nothing refers to, outside protected folders, after the listing guard.",
    "empty_directories": "Directories left without surviving files once orphans are removed, deepest first.",
    "file_reconciliation": "The storage cleanup manifest: orphan files and the directories they leave empty.",
    "report_lines": "The daily and weekly reports as posted: (report, line_no, line) with expiry markers.",
    "maintained_snapshot": "Every row of the tables a nightly run writes, as (table, row_json).",
    "maintenance_audit": "Rows affected by each upkeep rule in the nightly run, with unapplied policy rules marked.",
    "removed_rows": "Full copies of the users and channels the policy and orphan-channel rules remove.",
    "orphan_cascade_fixpoint": "Rows removed when the orphan sweep is repeated until nothing dangles, as (table, row_json).",
    "dangling_reference_counts": "Per reference between chat tables: rows pointing nowhere and rows with NULL.",
}


def _describe_rule_jobs() -> None:
    from chatkeep.plans.maintenance.descriptions import RULE_DOCS

    for name, text in JOB_DOCS.items():
        fn = globals().get(name)
        if fn is not None and fn.__doc__ is None:
            fn.__doc__ = text
    for name, text in RULE_DOCS.items():
        fn = globals().get(name)
        if fn is not None and fn.__doc__ is None:
            fn.__doc__ = text + " Runs the rule alone on the snapshot; returns the removed rows or the changed rows at their new values."


#: Tables of settings and memberships that an export may hold beside the core ones.
SETTINGS_TABLES = ("teammembers", "sidebarcategories", "sidebarchannels", "preferences")


def _nightly(spark: SparkSession, snapshot_dir: str, site: Site, preview_policy: bool = True, more: tuple[str, ...] = (), state_dir: str | None = None):
    load(spark, snapshot_dir, "users")
    s = read_snapshot(spark, snapshot_dir, CHAT_TABLES, optional=more)
    return run_nightly(s, site, state_dir or new_work_dir(spark, "nightly"), preview_policy=preview_policy)


def settings_maintenance(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Row statistics of preferences, sidebars and team memberships in a nightly run that cleans them too."""
    run = _nightly(spark, snapshot_dir, site, preview_policy=False, more=SETTINGS_TABLES)
    return run.statistics().where(F.col("table").isin(*SETTINGS_TABLES))


def _settings_rules(spark: SparkSession, snapshot_dir: str, site: Site, names: list[str]) -> DataFrame:
    return rulebook.effects(load(spark, snapshot_dir, "users", "channels", "posts", "teams", *SETTINGS_TABLES), site, names)


def orphan_preferences(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Preferences of vanished users, or that name a vanished user, channel or post, as (rule, table, action, row_json)."""
    return _settings_rules(spark, snapshot_dir, site, rulebook.PREFERENCE_RULES)


def reset_sidebar_order(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Sidebar sections whose sorting is reset and manual channel orders that are dropped, as (rule, table, action, row_json)."""
    return _settings_rules(spark, snapshot_dir, site, rulebook.SIDEBAR_RULES)


def nightly_maintenance(
    spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE, *, every_table: bool = False, state_dir: str | None = None
) -> DataFrame:
    """Run all upkeep rules in order; per-table row statistics.

    With ``site.dry_run`` false the maintained tables are published in
    ``site.extra['output_dir']`` (which must differ from ``snapshot_dir``),
    together with ``maintenance_audit.parquet`` and ``removed_rows.parquet``:
    readers of that folder see all of them or the snapshot before. Posts that
    go for good are first added to the archive in ``site.archive_dir`` (default:
    ``deleted_posts`` in the output folder).
    ``every_table`` maintains all tables that the folder holds, not only the
    core ones. A stopped run resumes when it is called with the same
    ``state_dir``, which must be on shared storage.
    """
    apply = not site.dry_run
    out = site.extra.get("output_dir")
    if apply and (not out or out.rstrip("/") == snapshot_dir.rstrip("/")):
        raise ValueError("a real run needs an output_dir other than the input snapshot")
    more = tuple(t for t in TABLE_DDL if t not in (*CHAT_TABLES, "storagefiles")) if every_table else ()
    run = _nightly(spark, snapshot_dir, site, preview_policy=apply, more=more, state_dir=state_dir)
    if apply:
        run.archive_deleted_posts(site.archive_dir or f"{out.rstrip('/')}/deleted_posts")

        def write(folder: str) -> None:
            run.write(folder)
            run.audit().write.parquet(f"{folder}/maintenance_audit.parquet")
            run.removed_rows().write.parquet(f"{folder}/removed_rows.parquet")

        publish(spark, out, write)
    return run.statistics()


def deleted_posts_archive(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    """Every post that the nightly upkeep removes for good, with the rule and the names of author, channel and team."""
    return _nightly(spark, snapshot_dir, site, preview_policy=False).deleted_posts()


def maintained_snapshot(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    run = _nightly(spark, snapshot_dir, site, preview_policy=False)
    parts = [
        df.select(F.lit(name).alias("table"), rulebook.row_json(df.columns).alias("row_json"))
        for name, df in sorted(run.tables().items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def maintenance_audit(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return _nightly(spark, snapshot_dir, site).audit()


def removed_rows(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return _nightly(spark, snapshot_dir, site).removed_rows()


def orphan_cascade_fixpoint(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    s = load(
        spark, snapshot_dir, "users", "userstatus", "sessions", "teams", "channels", "channelmembers",
        "posts", "reactions", "threads", "fileinfo",
    )
    return cascade_orphans(s, site, new_work_dir(spark, "orphan-cascade"))


def dangling_reference_counts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE) -> DataFrame:
    return _dangling_counts(load(spark, snapshot_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "F"}]


# ---------------------------------------------------------------- streaming


def _one_table(spark: SparkSession, snapshot_dir: str, table: str) -> str:
    """A pattern that names one table, be it a file or a folder of part files; a stream takes no plain file."""
    return table_path(published_folder(spark, snapshot_dir), table).removesuffix("t") + "[t]"


def stream_channel_window_counts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE, *, state_dir: str | None = None) -> DataFrame:
    """Run the channel-count stream over the posts table until it has caught up.

    Called again with the same ``state_dir``, it goes on with what is new.
    """
    from chatkeep.streaming import channel_counts

    s = load(spark, snapshot_dir, "channels", "teams")
    work = state_dir or new_work_dir(spark, "stream-channel-counts")
    query = channel_counts.start(
        spark, _one_table(spark, snapshot_dir, "posts"), s["channels"], s["teams"], site.as_of, site.cutoff,
        checkpoint=f"{work}/checkpoint", output=f"{work}/out",
    )
    query.awaitTermination()
    return channel_counts.current(spark, f"{work}/out")


def stream_top_reacted_posts(spark: SparkSession, snapshot_dir: str, site: Site = SAMPLE_SITE, *, state_dir: str | None = None) -> DataFrame:
    """Run the top-reacted stream over the reactions table until it has caught up.

    Called again with the same ``state_dir``, it goes on with what is new.
    """
    from chatkeep.streaming import top_reacted

    s = load(spark, snapshot_dir, "posts", "channels", "teams")
    work = state_dir or new_work_dir(spark, "stream-top-reacted")
    query = top_reacted.start(
        spark, _one_table(spark, snapshot_dir, "reactions"), s["posts"], s["channels"], s["teams"],
        site.as_of, site.base_url, site.top_k, checkpoint=f"{work}/checkpoint", output=f"{work}/out",
    )
    query.awaitTermination()
    return top_reacted.current(spark, f"{work}/out")


_describe_rule_jobs()
