"""The upkeep rules: retention, tombstone purge, orphan sweep, expiry, repair.

Each rule is a declarative entry: the table it changes, whether it deletes
or updates rows, the tables it reads, and a ``mark`` function. ``mark``
takes the target table and a snapshot of the other tables and returns the
target rows unchanged in number, plus

* ``_hit``: the rule applies to the row (NULL counts as false), and
* for updates, ``_new_<col>`` for every assigned column.

The same entry serves two uses: :func:`effect` runs one rule alone and
returns the removed rows or the changed rows at their new values, and the
nightly run (:mod:`chatkeep.plans.maintenance.nightly`) applies all rules
in order, each seeing the previous rules' output.

References follow SQL ``NOT IN`` (see :mod:`chatkeep.operators.dangling`).
Times compare strictly against ``ago(...)`` of the site's ``as_of``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatkeep.config import Site
from chatkeep.functions import jsonprops
from chatkeep.functions.idlists import listed_ids
from chatkeep.functions.timewin import ago, floor_second
from chatkeep.operators import differs, truth, with_dangling, with_member
from chatkeep.operators.dangling import hot_keys, lookup, lookup_few
from chatkeep.plans.activity import user_last_activity
from chatkeep.session import store
from chatkeep.sources.snapshot import Snapshot

Mark = Callable[[DataFrame, Snapshot, Site], DataFrame]


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    action: str  # "delete", "update" or "replace"
    reads: tuple[str, ...]
    mark: Mark
    assigns: tuple[str, ...] = ()
    phase: str = ""
    flag: str | None = None  # Site attribute that must be true for the rule to apply
    wide: tuple[str, ...] = ()  # free-text columns of the target table the rule reads


def _with_hit(t: DataFrame, hit: Column) -> DataFrame:
    return t.withColumn("_hit", hit)


def _dangles(t: DataFrame, edges: list[tuple[str | Column, DataFrame, str]]) -> tuple[DataFrame, Column]:
    """Add one NOT IN flag per edge; return the frame and the OR of the flags."""
    any_flag = F.lit(False)
    base = t
    for i, (col, parent, key) in enumerate(edges):
        flag = f"_dg{i}"
        t = with_dangling(t, col, parent, key, flag, hot_source=base)
        any_flag = any_flag | F.col(flag)
    return t, any_flag


def _drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_dg")])


def delete_if_dangling(*edges: tuple[str, str, str], guard: Callable[[], Column] | None = None) -> Mark:
    """Mark rows with a dangling reference along any edge (column, parent table, parent key)."""

    def mark(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
        # References of rows outside the guard aren't looked up: rootid is '' in most posts.
        t2, hit = _dangles(t, [(c if guard is None else F.when(guard(), F.col(c)), s[p], k) for c, p, k in edges])
        if guard is not None:
            hit = guard() & hit
        return _drop_flags(_with_hit(t2, hit))

    return mark


def delete_if(pred: Callable[[Site], Column]) -> Mark:
    """Mark rows where ``pred(site)`` holds."""
    def mark(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
        return _with_hit(t, pred(site))

    return mark


def tombstoned() -> Column:
    """deleteat is set (NULL is not tombstoned)."""
    return F.col("deleteat") != 0


def undeleted() -> Column:
    """deleteat is 0 or NULL."""
    return (F.col("deleteat") == 0) | F.col("deleteat").isNull()


# ---------------------------------------------------------------- policy


def _idle_users(s: Snapshot, before: int, guests_only: bool, users: DataFrame | None = None) -> DataFrame:
    """Ids of users whose last activity, floored to the second, is before ``before``."""
    users = s["users"] if users is None else users
    if guests_only:
        users = users.where(F.col("roles").contains("system_guest"))
    last = user_last_activity(users, s["userstatus"], s["sessions"])
    floored = F.col("lastactivity") - F.pmod(F.col("lastactivity"), F.lit(1000))
    return last.where(floored < F.lit(before)).select(F.col("userid").alias("id"))


def _idle_cutoff(site: Site, guests_only: bool) -> int:
    return ago(site.as_of, days=91) if guests_only else ago(site.as_of, months=48)


def reassign_posts_of_idle(guests_only: bool) -> Mark:
    """Give the archive account the posts of idle guests (or of dormant accounts)."""
    def mark(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
        idle = _idle_users(s, _idle_cutoff(site, guests_only), guests_only)
        flagged = with_member(t, "userid", idle, "id", "_idle")
        return flagged.withColumn("_hit", F.col("_idle")).withColumn("_new_userid", F.lit(site.sentinel)).drop("_idle")

    return mark


def purge_idle(guests_only: bool) -> Mark:
    """Mark idle guests (or dormant accounts) for deletion."""
    def mark(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
        idle = _idle_users(s, _idle_cutoff(site, guests_only), guests_only, users=t)
        flagged = with_member(t, "id", idle, "id", "_idle")
        return flagged.withColumn("_hit", F.col("_idle")).drop("_idle")

    return mark


def _purge_unverified(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    start = ago(site.as_of, days=31)
    recent = s["posts"].where(F.col("createat") > F.lit(start)).select("userid")
    flagged = with_dangling(t, "id", recent, "userid", "_quiet")
    hit = (F.col("emailverified") == F.lit(False)) & (F.col("updateat") < F.lit(start)) & F.col("_quiet")
    return flagged.withColumn("_hit", hit).drop("_quiet")


def _reassign_creators(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    flagged = with_dangling(t, "creatorid", s["users"], "id", "_gone")
    hit = (F.col("creatorid") != "") & F.col("_gone")
    return flagged.withColumn("_hit", hit).withColumn("_new_creatorid", F.lit(site.sentinel)).drop("_gone")


def _purge_lonely(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    start = ago(site.as_of, months=12)
    members = s["channelmembers"].groupBy(F.col("channelid").alias("_cid")).agg(F.count(F.lit(1)).alias("_n"))
    joined = t.join(members, t["id"] == members["_cid"], "left")
    hit = (
        (F.col("type").isNull() | (F.col("type") != "O"))
        & (F.col("lastpostat") < F.lit(start))
        & (F.col("updateat") < F.lit(start))
        & (F.coalesce(F.col("_n"), F.lit(0)) < 2)
    )
    return joined.withColumn("_hit", hit).drop("_cid", "_n")


def _purge_unmanaged(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    hit = (
        (F.col("teamid") == F.lit(site.managed_team))
        & (F.col("type") == "O")
        & ~F.col("creatorid").isin(site.bot_user, "")
    )
    return _with_hit(t, hit)


# ---------------------------------------------------------------- history


def _older_than_31(column: str, extra: Callable[[], Column] | None = None) -> Callable[[Site], Column]:
    def pred(site: Site) -> Column:
        p = F.col(column) < F.lit(ago(site.as_of, days=31))
        return p & extra() if extra else p

    return pred


# ---------------------------------------------------------------- expiry

# Post types that announce membership and channel changes; they expire at
# any age once the system-message flag is on.
SYSTEM_MESSAGE_TYPES = (
    "system_join_team",
    "system_leave_team",
    "system_add_to_team",
    "system_remove_from_team",
    "system_join_channel",
    "system_leave_channel",
    "system_purpose_change",
    "system_header_change",
    "system_guest_join_channel",
)
# Post types that expire only when the bot made them (props.userId).
BOT_ADD_TYPES = ("system_add_to_channel", "system_add_guest_to_chan")


def _expire_system(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    jsonprops.enable_last_key_wins(t.sparkSession)
    by_bot = jsonprops.is_string(jsonprops.parse(F.col("props")), "userId", site.bot_user)
    hit = undeleted() & (
        F.col("type").isin(*SYSTEM_MESSAGE_TYPES)
        | (F.col("type").isin(*BOT_ADD_TYPES) & jsonprops.may_have(F.col("props"), "userId") & truth(by_bot))
    )
    now = F.lit(floor_second(site.as_of))
    return t.withColumns({"_hit": hit, "_new_deleteat": now, "_new_updateat": now})


def marker(text: str) -> str:
    """The expiry marker ``text`` as written in messages: two backticks each side."""
    return f"``{text}``"


def expiry_rules(site: Site) -> list[tuple[str, Column]]:
    """Ordered (label, condition) pairs; the first true one names the row."""
    doc = jsonprops.parse(F.col("props"))
    prop = "somecleaner_autodelete"
    has_prop = jsonprops.may_have(F.col("props"), prop)
    msg = F.col("message")
    age = F.col("createat")

    def older(days: int) -> Column:
        return age < F.lit(ago(site.as_of, days=days))

    return [
        ("bot_marker_day", msg.startswith(marker("BOT-AUTODELETE-DAY")) & older(2)),
        ("bot_marker_week", msg.startswith(marker("BOT-AUTODELETE-WEEK")) & older(7)),
        ("marker_month", msg.like("``AUTODELETE%``%") & older(31)),
        ("marker_day", msg.startswith(marker("AUTODELETE-DAY")) & older(2)),
        ("marker_week", msg.startswith(marker("AUTODELETE-WEEK")) & older(7)),
        ("prop_day", has_prop & truth(jsonprops.is_string(doc, prop, "day")) & older(1)),
        ("prop_week", has_prop & truth(jsonprops.is_string(doc, prop, "week")) & older(7)),
        ("prop_month", has_prop & truth(jsonprops.has_key(doc, prop)) & older(31)),
    ]


def _expire_marked(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    jsonprops.enable_last_key_wins(t.sparkSession)
    label = F.lit(None).cast("string")
    for name, cond in reversed(expiry_rules(site)):
        label = F.when(truth(cond), F.lit(name)).otherwise(label)
    candidate = undeleted() & (F.col("ispinned") == F.lit(False))
    now = F.lit(floor_second(site.as_of))
    return t.withColumns(
        {
            "_label": F.when(candidate, label),
            "_hit": candidate & label.isNotNull(),
            "_new_deleteat": now,
            "_new_updateat": now,
        }
    )


# ---------------------------------------------------------------- repair


def _propagate_thread_deletion(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    roots = s["posts"].where(tombstoned()).select(F.col("id").alias("_rid"), F.col("deleteat").alias("_rdel"))
    joined = t.join(roots, t["postid"] == roots["_rid"], "left")
    pending = (F.col("threaddeleteat") == 0) | F.col("threaddeleteat").isNull()
    return joined.withColumns({"_hit": pending & F.col("_rid").isNotNull(), "_new_threaddeleteat": F.col("_rdel")}).drop(
        "_rid", "_rdel"
    )


def _propagate_reply_deletion(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    roots = s["posts"].where(tombstoned()).select(F.col("id").alias("_rid"), F.col("deleteat").alias("_rdel"))
    joined = lookup_few(t, "rootid", store(roots, "deleted-roots"), "_rid")
    return joined.withColumns({"_hit": undeleted() & F.col("_rid").isNotNull(), "_new_deleteat": F.col("_rdel")}).drop("_rid", "_rdel")


def thread_replies(posts: DataFrame) -> DataFrame:
    """Per root id: reply count (tombstoned included) and sorted distinct authors."""
    return posts.where(F.col("rootid").isNotNull() & (F.col("rootid") != "")).groupBy(
        F.col("rootid").alias("_root")
    ).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.array_sort(F.collect_set("userid")).alias("_part"),
    )


def _rebuild_thread_stats(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    stats = thread_replies(s["posts"])
    joined = t.join(stats, t["postid"] == stats["_root"], "left")
    new_part = F.to_json(F.col("_part"))
    # Compare parsed values: spacing does not matter, order and types do,
    # and text that is not a JSON array always differs.
    stored = jsonprops.parse(F.col("participants"))
    is_array = F.schema_of_variant(stored).startswith("ARRAY")
    part_differs = F.col("participants").isNotNull() & (
        stored.isNull() | ~F.coalesce(is_array, F.lit(False)) | (F.to_json(stored) != new_part)
    )
    count_differs = F.col("replycount").isNotNull() & (F.col("replycount") != F.col("_cnt"))
    hit = F.col("_root").isNotNull() & (count_differs | part_differs)
    return joined.withColumns({"_hit": hit, "_new_replycount": F.col("_cnt"), "_new_participants": new_part}).drop(
        "_root", "_cnt", "_part"
    )


def channel_post_stats(posts: DataFrame) -> DataFrame:
    """Per channel: message counts and last post times as the server keeps them.

    Counts skip system messages (type LIKE 'system_%') and copies
    (originalid not ''); times consider every post. Tombstoned posts count.
    """
    root = F.col("rootid").isNull() | (F.col("rootid") == "")
    counted = (~F.col("type").like("system_%")) & (F.col("originalid") == "")
    return posts.groupBy(F.col("channelid").alias("_cid")).agg(
        F.count_if(counted).alias("_cnt"),
        F.count_if(counted & root).alias("_cntr"),
        F.max("createat").alias("_last"),
        F.max(F.when(root, F.col("createat"))).alias("_lastr"),
    )


def _rebuild_channel_counts(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    stats = channel_post_stats(s["posts"])
    joined = t.join(stats, t["id"] == stats["_cid"], "left")
    cnt = F.coalesce(F.col("_cnt"), F.lit(0)).cast("long")
    cntr = F.coalesce(F.col("_cntr"), F.lit(0)).cast("long")
    hit = differs(F.col("totalmsgcount"), cnt) | differs(F.col("totalmsgcountroot"), cntr)
    return joined.withColumns({"_hit": hit, "_new_totalmsgcount": cnt, "_new_totalmsgcountroot": cntr}).drop(
        "_cid", "_cnt", "_cntr", "_last", "_lastr"
    )


def _rebuild_channel_last_post(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    stats = channel_post_stats(s["posts"])
    joined = t.join(stats, t["id"] == stats["_cid"], "left")
    last = F.coalesce(F.col("_last"), F.lit(0)).cast("long")
    lastr = F.coalesce(F.col("_lastr"), F.lit(0)).cast("long")
    hit = (F.col("lastpostat") > last) | (F.col("lastrootpostat") > lastr)
    return joined.withColumns({"_hit": hit, "_new_lastpostat": last, "_new_lastrootpostat": lastr}).drop(
        "_cid", "_cnt", "_cntr", "_last", "_lastr"
    )


def _clamp_members(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    ch = s["channels"].select(
        F.col("id").alias("_cid"),
        F.col("totalmsgcount").alias("_tot"),
        F.col("totalmsgcountroot").alias("_totr"),
        F.col("lastpostat").alias("_lp"),
    )
    # The town square holds every user, so one channel id covers many rows.
    joined = lookup(t.withColumn("_ck", F.col("channelid")), "_ck", ch, "_cid", hot_keys(t, F.col("channelid"))).drop("_ck")

    def cap(col: str, limit: str) -> Column:
        return F.when(F.col(col) > F.col(limit), F.col(limit)).otherwise(F.col(col))

    return joined.withColumns(
        {
            "_hit": F.col("_cid").isNotNull(),
            "_new_msgcount": cap("msgcount", "_tot"),
            "_new_msgcountroot": cap("msgcountroot", "_totr"),
            "_new_lastviewedat": cap("lastviewedat", "_lp"),
        }
    ).drop("_cid", "_tot", "_totr", "_lp")


PUBLIC_DIRECTORY_COLUMNS = ("id", "deleteat", "teamid", "displayname", "name", "header", "purpose")


def public_directory(channels: DataFrame) -> DataFrame:
    """The public-channel directory: type O channels, archived ones included."""
    return channels.where(F.col("type") == "O").select(*PUBLIC_DIRECTORY_COLUMNS)


def _refresh_public(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    return public_directory(s["channels"]).withColumn("_hit", F.lit(True))


def _fix_promoted_guests(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    roles = s["users"].select(F.col("id").alias("_uid"), F.col("roles").alias("_roles"))
    roles = roles.groupBy("_uid").agg(F.first("_roles").alias("_roles"))
    joined = lookup(t.withColumn("_uk", F.col("userid")), "_uk", roles, "_uid", hot_keys(t, F.col("userid"))).drop("_uk")
    hit = (F.col("schemeguest") == F.lit(True)) & F.col("_uid").isNotNull() & (F.col("_roles") != "system_guest")
    return joined.withColumns({"_hit": hit, "_new_schemeuser": F.lit(True), "_new_schemeguest": F.lit(False)}).drop(
        "_uid", "_roles"
    )


STRIPPED_PROP = "disable_group_highlight"


def _strip_prop(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    jsonprops.enable_last_key_wins(t.sparkSession)
    doc = jsonprops.parse(F.col("props"))
    present = jsonprops.may_have(F.col("props"), STRIPPED_PROP) & truth(jsonprops.has_key(doc, STRIPPED_PROP))
    return t.withColumns(
        {
            "_hit": present,
            "_new_props": F.when(present, jsonprops.without_key("props", STRIPPED_PROP)).otherwise(F.col("props")),
        }
    )


def _group_channel_prefs(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    other = s["channels"].where(~F.col("type").isin("G", "D")).select("id")
    flagged = with_member(t, "name", other, "id", "_other")
    return flagged.withColumn("_hit", (F.col("category") == "group_channel_show") & F.col("_other")).drop("_other")


def _reset_sorting(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    hit = (F.col("type") == "channels") & (F.col("sorting") != "")
    return t.withColumns({"_hit": hit, "_new_sorting": F.lit("")})


def _clear_sidebar_order(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    cats = s["sidebarcategories"].where(F.col("type") == "channels").select("id")
    flagged = with_member(t, "categoryid", cats, "id", "_in")
    return flagged.withColumn("_hit", F.col("_in")).drop("_in")


def _fileinfo_unlisted(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    listed = s["posts"].select(F.explode(listed_ids(F.col("fileids"))).alias("fid"))
    flagged = with_dangling(t, "id", listed, "fid", "_unlisted")
    return flagged.withColumn("_hit", F.col("_unlisted")).drop("_unlisted")


def _orphan_threads(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    flagged = with_dangling(t, "postid", s["posts"], "id", "_gone")
    return flagged.withColumn("_hit", F.col("_gone") | (F.col("replycount") == 0)).drop("_gone")


def _pref_guard(category: str) -> Callable[[], Column]:
    return lambda: F.col("category") == category


def _pref_view_time(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    spark = t.sparkSession
    parent = s["channels"].select("id").unionByName(spark.createDataFrame([("",)], "id string"))
    concerned = F.col("category") == "channel_approximate_view_time"
    flagged = with_dangling(t, F.when(concerned, F.col("name")), parent, "id", "_gone")
    return flagged.withColumn("_hit", concerned & F.col("_gone")).drop("_gone")


def _ne_empty(col: str) -> Callable[[], Column]:
    return lambda: F.col(col) != ""


def _private_channels(t: DataFrame, s: Snapshot, site: Site) -> DataFrame:
    flagged = with_dangling(t, "id", s["channelmembers"], "channelid", "_empty")
    return flagged.withColumn("_hit", (F.col("type") == "P") & F.col("_empty")).drop("_empty")


D, U, R = "delete", "update", "replace"

RULES: tuple[Rule, ...] = (
    # Account and channel policy (only with enforce_policy).
    Rule("purge_unverified_users", "users", D, ("users", "posts"), _purge_unverified, phase="policy", flag="enforce_policy"),
    Rule("reassign_idle_guest_posts", "posts", U, ("users", "userstatus", "sessions"), reassign_posts_of_idle(True), ("userid",), "policy", "enforce_policy"),
    Rule("purge_idle_guests", "users", D, ("userstatus", "sessions"), purge_idle(True), phase="policy", flag="enforce_policy"),
    Rule("reassign_dormant_user_posts", "posts", U, ("users", "userstatus", "sessions"), reassign_posts_of_idle(False), ("userid",), "policy", "enforce_policy"),
    Rule("purge_dormant_users", "users", D, ("userstatus", "sessions"), purge_idle(False), phase="policy", flag="enforce_policy"),
    Rule("reassign_channel_creators", "channels", U, ("users",), _reassign_creators, ("creatorid",), "policy", "enforce_policy"),
    Rule("purge_lonely_channels", "channels", D, ("channelmembers",), _purge_lonely, phase="policy", flag="enforce_policy"),
    Rule("purge_unmanaged_channels", "channels", D, (), _purge_unmanaged, phase="policy", flag="enforce_policy"),
    # History retention.
    Rule("expire_audits", "audits", D, (), delete_if(_older_than_31("createat")), phase="history"),
    Rule("expire_jobs", "jobs", D, (), delete_if(_older_than_31("createat", lambda: F.col("status") == "success")), phase="history"),
    Rule("expire_linkmetadata", "linkmetadata", D, (), delete_if(_older_than_31("timestamp")), phase="history"),
    Rule("expire_member_history", "channelmemberhistory", D, (), delete_if(_older_than_31("leavetime")), phase="history"),
    # Tombstone purge.
    Rule("purge_deleted_posts", "posts", D, (), delete_if(lambda site: tombstoned() & (F.col("deleteat") < F.lit(ago(site.as_of, days=14)))), phase="tombstone"),
    Rule("purge_deleted_drafts", "drafts", D, (), delete_if(lambda site: tombstoned() | (F.col("message") == "")), phase="tombstone"),
    Rule("purge_deleted_channels", "channels", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_emoji", "emoji", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_reactions", "reactions", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule(
        "purge_deleted_teammembers", "teammembers", D, (),
        delete_if(lambda site: tombstoned() | ((F.col("schemeuser") == F.lit(False)) & (F.col("schemeadmin") == F.lit(False)) & (F.col("schemeguest") == F.lit(False)))),
        phase="tombstone",
    ),
    Rule("purge_deleted_usergroups", "usergroups", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_groupmembers", "groupmembers", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_commands", "commands", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_outgoing_hooks", "outgoingwebhooks", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    Rule("purge_deleted_incoming_hooks", "incomingwebhooks", D, (), delete_if(lambda site: tombstoned()), phase="tombstone"),
    # Orphan sweep, one pass.
    Rule("orphan_commands", "commands", D, ("teams",), delete_if_dangling(("teamid", "teams", "id")), phase="orphan"),
    Rule("orphan_channels", "channels", D, ("teams",), delete_if_dangling(("teamid", "teams", "id"), guard=_ne_empty("teamid")), phase="orphan"),
    Rule("orphan_private_channels", "channels", D, ("channelmembers",), _private_channels, phase="orphan"),
    Rule("orphan_posts", "posts", D, ("channels", "users"), delete_if_dangling(("channelid", "channels", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_replies", "posts", D, ("posts",), delete_if_dangling(("rootid", "posts", "id"), guard=_ne_empty("rootid")), phase="orphan"),
    Rule("orphan_threads", "threads", D, ("posts",), _orphan_threads, phase="orphan"),
    Rule(
        "orphan_threadmemberships", "threadmemberships", D, ("threads", "posts", "users"),
        delete_if_dangling(("postid", "threads", "postid"), ("postid", "posts", "id"), ("userid", "users", "id")),
        phase="orphan",
    ),
    Rule("orphan_reactions", "reactions", D, ("posts", "users"), delete_if_dangling(("postid", "posts", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_post_priorities", "postspriority", D, ("posts",), delete_if_dangling(("postid", "posts", "id")), phase="orphan"),
    Rule("orphan_acknowledgements", "postacknowledgements", D, ("posts", "users"), delete_if_dangling(("postid", "posts", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_channelmembers", "channelmembers", D, ("channels", "users"), delete_if_dangling(("channelid", "channels", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_member_history", "channelmemberhistory", D, ("channels", "users"), delete_if_dangling(("channelid", "channels", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_teammembers", "teammembers", D, ("users",), delete_if_dangling(("userid", "users", "id")), phase="orphan"),
    Rule("orphan_groupmembers", "groupmembers", D, ("usergroups", "users"), delete_if_dangling(("groupid", "usergroups", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_status", "userstatus", D, ("users",), delete_if_dangling(("userid", "users", "id")), phase="orphan"),
    Rule("orphan_sidebar_categories", "sidebarcategories", D, ("teams", "users"), delete_if_dangling(("teamid", "teams", "id"), ("userid", "users", "id")), phase="orphan"),
    Rule("orphan_sidebar_channels", "sidebarchannels", D, ("channels", "sidebarcategories"), delete_if_dangling(("channelid", "channels", "id"), ("categoryid", "sidebarcategories", "id")), phase="orphan"),
    Rule("orphan_sessions", "sessions", D, ("users",), delete_if_dangling(("userid", "users", "id")), phase="orphan"),
    Rule("orphan_fileinfo", "fileinfo", D, ("posts",), _fileinfo_unlisted, phase="orphan"),
    Rule("orphan_preferences", "preferences", D, ("users",), delete_if_dangling(("userid", "users", "id")), phase="orphan"),
    Rule("orphan_pref_direct_channel", "preferences", D, ("users",), delete_if_dangling(("name", "users", "id"), guard=_pref_guard("direct_channel_show")), phase="orphan"),
    Rule("orphan_pref_view_time", "preferences", D, ("channels",), _pref_view_time, phase="orphan"),
    Rule("orphan_pref_favorite", "preferences", D, ("channels",), delete_if_dangling(("name", "channels", "id"), guard=_pref_guard("favorite_channel")), phase="orphan"),
    Rule("orphan_pref_flagged", "preferences", D, ("posts",), delete_if_dangling(("name", "posts", "id"), guard=_pref_guard("flagged_post")), phase="orphan"),
    # Message expiry (each behind its own flag).
    Rule("expire_system_messages", "posts", U, (), _expire_system, ("deleteat", "updateat"), "expiry", "expire_system"),
    Rule("expire_marked_messages", "posts", U, (), _expire_marked, ("deleteat", "updateat"), "expiry", "expire_marked", ("message",)),
    # Derived-data repair.
    Rule("propagate_thread_deletion", "threads", U, ("posts",), _propagate_thread_deletion, ("threaddeleteat",), "repair"),
    Rule("propagate_reply_deletion", "posts", U, ("posts",), _propagate_reply_deletion, ("deleteat",), "repair"),
    Rule("rebuild_thread_stats", "threads", U, ("posts",), _rebuild_thread_stats, ("replycount", "participants"), "repair"),
    Rule("rebuild_channel_counts", "channels", U, ("posts",), _rebuild_channel_counts, ("totalmsgcount", "totalmsgcountroot"), "repair"),
    Rule("rebuild_channel_last_post", "channels", U, ("posts",), _rebuild_channel_last_post, ("lastpostat", "lastrootpostat"), "repair"),
    Rule("clamp_member_counters", "channelmembers", U, ("channels",), _clamp_members, ("msgcount", "msgcountroot", "lastviewedat"), "repair"),
    Rule("refresh_public_channels", "publicchannels", R, ("channels",), _refresh_public, phase="repair"),
    Rule("fix_group_channel_prefs", "preferences", D, ("channels",), _group_channel_prefs, phase="repair"),
    Rule("fix_promoted_guests", "channelmembers", U, ("users",), _fix_promoted_guests, ("schemeuser", "schemeguest"), "repair"),
    Rule("strip_post_prop", "posts", U, (), _strip_prop, ("props",), "repair"),
    Rule("reset_sidebar_sorting", "sidebarcategories", U, (), _reset_sorting, ("sorting",), "repair"),
    Rule("clear_sidebar_order", "sidebarchannels", D, ("sidebarcategories",), _clear_sidebar_order, phase="repair"),
)

RULES_BY_NAME: dict[str, Rule] = {r.name: r for r in RULES}


def applicable(rule: Rule, snap: Snapshot) -> bool:
    """A rule runs only when its table and every table it reads are present."""
    if rule.action == R:
        return snap.has(*rule.reads)
    return snap.has(rule.table, *rule.reads)


def changed_condition(rule: Rule) -> Column:
    """Row is hit and at least one assigned value actually changes."""
    hit = truth(F.col("_hit"))
    if rule.action != U:
        return hit
    diff = F.lit(False)
    for c in rule.assigns:
        diff = diff | differs(F.col(f"_new_{c}"), F.col(c))
    return hit & diff


def effect(rule: Rule | str, snap: Snapshot, site: Site) -> DataFrame:
    """Run one rule alone on ``snap``.

    Deletes return the removed rows with the input's columns; updates return
    the changed rows at their new values (plus ``rule`` for rules that name
    the sub-rule that matched); replacements return the new table.
    """
    rule = RULES_BY_NAME[rule] if isinstance(rule, str) else rule
    if rule.action == R:
        return rule.mark(snap.get(rule.table), snap, site).drop("_hit")
    t = snap[rule.table]
    marked = rule.mark(t, snap, site)
    hits = marked.where(changed_condition(rule))
    if rule.action == D:
        return hits.select(*t.columns)
    cols = [F.col(f"_new_{c}").alias(c) if c in rule.assigns else F.col(c) for c in t.columns]
    if "_label" in marked.columns:
        cols.append(F.col("_label").alias("rule"))
    return hits.select(*cols)


def row_json(columns: list[str]) -> Column:
    """A row as a JSON object with all ``columns``, NULLs included."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def removed_as_json(rule_effect: DataFrame, table: str) -> DataFrame:
    """(table, row_json) for removed rows."""
    return rule_effect.select(F.lit(table).alias("table"), row_json(rule_effect.columns).alias("row_json"))


def effects(snap: Snapshot, site: Site, names: list[str]) -> DataFrame:
    """(rule, table, action, row_json) for each named rule run alone on ``snap``.

    Deletes list the removed rows, updates the changed rows at their new
    values. Rules whose tables are absent are skipped.
    """
    spark = snap.spark
    parts = []
    for name in names:
        rule = RULES_BY_NAME[name]
        if not applicable(rule, snap):
            continue
        out = effect(rule, snap, site)
        parts.append(
            out.select(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.table).alias("table"),
                F.lit("delete" if rule.action == D else "update").alias("action"),
                row_json(out.columns).alias("row_json"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "rule string, table string, action string, row_json string")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Rule groups reported together.
MEMBERSHIP_ORPHAN_RULES = [
    "orphan_commands",
    "orphan_threadmemberships",
    "orphan_post_priorities",
    "orphan_acknowledgements",
    "orphan_member_history",
    "orphan_teammembers",
    "orphan_groupmembers",
    "orphan_sidebar_categories",
    "orphan_sidebar_channels",
]
PREFERENCE_RULES = [
    "orphan_preferences",
    "orphan_pref_direct_channel",
    "orphan_pref_view_time",
    "orphan_pref_favorite",
    "orphan_pref_flagged",
    "fix_group_channel_prefs",
]
HISTORY_RULES = ["expire_audits", "expire_jobs", "expire_linkmetadata", "expire_member_history"]
SETTINGS_RULES = [
    "purge_deleted_drafts",
    "purge_deleted_teammembers",
    "purge_deleted_usergroups",
    "purge_deleted_groupmembers",
    "purge_deleted_commands",
    "purge_deleted_outgoing_hooks",
    "purge_deleted_incoming_hooks",
]
SIDEBAR_RULES = ["reset_sidebar_sorting", "clear_sidebar_order"]
