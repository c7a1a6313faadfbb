"""Channel reports: posting activity per public channel and most-reacted posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatkeep.functions.timewin import ago
from chatkeep.plans.activity import WINDOWS, window_starts

# Window order of the report columns.
CHANNEL_WINDOWS = ("cutoff", "month", "week", "day")
COUNT_COLUMNS = [f"{w}_{m}" for w in CHANNEL_WINDOWS for m in ("posts", "users")]


def _public_team_channels(channels: DataFrame, teams: DataFrame) -> DataFrame:
    """Public channels whose team exists, with team and channel names.

    ``teams`` holds a few dozen rows and does not grow with activity, so
    it is broadcast.
    """
    team_names = F.broadcast(teams.select(F.col("id").alias("teamid"), F.col("name").alias("team")))
    public = channels.where(F.col("type") == "O").select(
        F.col("id").alias("channelid"), "teamid", F.col("name").alias("channel")
    )
    return public.join(team_names, "teamid").drop("teamid")


def _considered_posts(posts: DataFrame, starts: dict[str, int]) -> DataFrame:
    # Live posts after the earliest window start; the range filter reaches
    # the Parquet scan.
    earliest = min(starts.values())
    return posts.where((F.col("deleteat") == 0) & (F.col("createat") > F.lit(earliest))).select(
        "channelid", "userid", "createat"
    )


def channel_window_counts(
    posts: DataFrame, channels: DataFrame, teams: DataFrame, as_of: int, cutoff: int
) -> DataFrame:
    """Live posts and distinct authors per public channel and window.

    Channels appear when they are public, have a team and have a live post
    after the cutoff. Windows do not clip each other: the month may exceed
    the cutoff count when the cutoff is later. Distinct authors are exact,
    computed in two aggregation levels (per channel and author, then per
    channel) rather than with several COUNT(DISTINCT), which would expand
    every row once per window.
    """
    starts = window_starts(as_of, cutoff)
    considered = _considered_posts(posts, starts)
    per_author = considered.groupBy("channelid", "userid").agg(
        *[F.count_if(F.col("createat") > F.lit(starts[w])).alias(w) for w in CHANNEL_WINDOWS]
    )
    aggs = []
    for w in CHANNEL_WINDOWS:
        aggs.append(F.sum(w).cast("long").alias(f"{w}_posts"))
        aggs.append(F.count_if((F.col(w) > 0) & F.col("userid").isNotNull()).alias(f"{w}_users"))
    per_channel = per_author.groupBy("channelid").agg(*aggs).where(F.col("cutoff_posts") > 0)
    named = per_channel.join(_public_team_channels(channels, teams), "channelid")
    return named.select("channelid", "team", "channel", *COUNT_COLUMNS).orderBy(
        F.desc("cutoff_posts"), "channelid"
    )


def approx_channel_window_counts(
    posts: DataFrame,
    channels: DataFrame,
    teams: DataFrame,
    as_of: int,
    cutoff: int,
    lg_k: int = 14,
) -> DataFrame:
    """:func:`channel_window_counts` with distinct authors estimated.

    One aggregation level: per channel an exact count and a DataSketches HLL
    sketch per window (compact binary buffers, merged map-side), so there
    is no per-author shuffle. With ``lg_k = 14`` the relative standard
    error is under 1%, and small sets are counted exactly. Estimates are
    capped at the post count and are 0 for an empty window.
    """
    starts = window_starts(as_of, cutoff)
    considered = _considered_posts(posts, starts)
    aggs = []
    for w in CHANNEL_WINDOWS:
        inside = F.col("createat") > F.lit(starts[w])
        n = F.count_if(inside)
        aggs.append(n.cast("long").alias(f"{w}_posts"))
        aggs.append(distinct_estimate(F.when(inside, F.col("userid")), n, lg_k).alias(f"{w}_users"))
    per_channel = considered.groupBy("channelid").agg(*aggs).where(F.col("cutoff_posts") > 0)
    named = per_channel.join(_public_team_channels(channels, teams), "channelid")
    return named.select("channelid", "team", "channel", *COUNT_COLUMNS).orderBy(
        F.desc("cutoff_posts"), "channelid"
    )


def distinct_estimate(values: Column, rows: Column, lg_k: int) -> Column:
    """HLL estimate of distinct non-NULL ``values``, 0 when there are none,
    never above ``rows``."""
    est = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)), F.lit(0))
    return F.when(rows == 0, F.lit(0)).otherwise(F.least(est, rows)).cast("long")


def channel_activity(counts: DataFrame, team_suffix: str, min_posts: int) -> DataFrame:
    """Rows of :func:`channel_window_counts` with more than ``min_posts`` posts
    since the cutoff, in teams whose name ends with ``team_suffix``."""
    return counts.where(
        (F.col("cutoff_posts") > F.lit(min_posts)) & F.col("team").endswith(F.lit(team_suffix))
    )


def channel_activity_totals(activity: DataFrame) -> DataFrame:
    """Summed post counts of the reported channels; 0 when none are reported."""
    return activity.agg(
        *[F.coalesce(F.sum(f"{w}_posts"), F.lit(0)).cast("long").alias(f"{w}_posts") for w in CHANNEL_WINDOWS]
    )


def reactions_per_post(reactions: DataFrame) -> DataFrame:
    """Reaction rows per post, tombstoned and repeated rows included."""
    return reactions.groupBy("postid").agg(F.count(F.lit(1)).alias("cnt"))


def recent_public_posts(posts: DataFrame, channels: DataFrame, as_of: int, months: int = 6) -> DataFrame:
    """Posts (any state) created after ``ago(months)`` in channels of type O."""
    recent = posts.where(F.col("createat") > F.lit(ago(as_of, months=months))).select(
        F.col("id").alias("postid"), "channelid"
    )
    public = channels.where(F.col("type") == "O").select(
        F.col("id").alias("channelid"), "teamid", F.col("name").alias("channel")
    )
    return recent.join(public, "channelid")


def label_top_posts(ranked: DataFrame, teams: DataFrame, base_url: str) -> DataFrame:
    """Attach team names, link and label; posts whose team is missing drop out."""
    team_names = F.broadcast(teams.select(F.col("id").alias("teamid"), F.col("name").alias("team")))
    named = ranked.join(team_names, "teamid", "left").where(F.col("team").isNotNull())
    return named.select(
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("team"), F.lit("/pl/"), F.col("postid")).alias("url"),
        F.concat(F.col("team"), F.lit("::"), F.col("channel")).alias("channelname"),
        F.col("cnt").cast("long").alias("cnt"),
        "postid",
    ).orderBy(F.desc("cnt"), "postid")


def top_reacted_posts(
    reactions: DataFrame,
    posts: DataFrame,
    channels: DataFrame,
    teams: DataFrame,
    as_of: int,
    base_url: str,
    k: int = 30,
) -> DataFrame:
    """The ``k`` recent public posts with most reaction rows, ties by post id.

    Reactions are counted per post before the join, so a post holding a
    large share of all reactions is combined map-side. The top ``k`` is
    taken before dropping posts without a team, so fewer than ``k`` rows
    may remain. The limit is the report's purpose: a top-k list.
    """
    counted = reactions_per_post(reactions).join(recent_public_posts(posts, channels, as_of), "postid")
    top = counted.orderBy(F.desc("cnt"), "postid").limit(k)
    return label_top_posts(top, teams, base_url)


__all__ = [
    "CHANNEL_WINDOWS",
    "COUNT_COLUMNS",
    "WINDOWS",
    "approx_channel_window_counts",
    "channel_activity",
    "channel_activity_totals",
    "channel_window_counts",
    "top_reacted_posts",
]
