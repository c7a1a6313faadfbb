"""User activity reports: who was online and who posted, per trailing window.

Windows are "strictly after" ``ago(1 day)``, ``ago(1 week)``,
``ago(1 calendar month)`` and the cutoff instant, with no upper bound.
Counts are 0, never NULL, when nothing qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatkeep.functions.timewin import DAY_MS, ago, from_ms

WINDOWS = ("day", "week", "month", "cutoff")


def window_starts(as_of: int, cutoff: int) -> dict[str, int]:
    """Exclusive start (epoch ms) of each report window."""
    return {
        "day": ago(as_of, days=1),
        "week": ago(as_of, weeks=1),
        "month": ago(as_of, months=1),
        "cutoff": cutoff,
    }


def _window_counts(latest: Column, starts: dict[str, int]) -> list[Column]:
    return [F.count_if(latest > F.lit(starts[w])).alias(f"cnt_{w}") for w in WINDOWS]


def user_last_activity(users: DataFrame, userstatus: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per users row: the latest of presence, any session and account update.

    NULLs are skipped; NULL only when all three are NULL. Session and
    presence rows are aggregated per user before the join, so a user with
    many sessions adds no join fan-out and the hot-key work is combined
    map-side.
    """
    sess = sessions.groupBy("userid").agg(F.max("lastactivityat").alias("_sess"))
    status = userstatus.groupBy("userid").agg(F.max("lastactivityat").alias("_stat"))
    base = users.select(F.col("id").alias("userid"), "updateat")
    joined = base.join(status, "userid", "left").join(sess, "userid", "left")
    return joined.select(
        "userid",
        F.greatest("_stat", "_sess", "updateat").cast("long").alias("lastactivity"),
    )


def users_online(
    users: DataFrame, userstatus: DataFrame, sessions: DataFrame, as_of: int, cutoff: int
) -> DataFrame:
    """Users whose last activity falls in each window; one row."""
    last = user_last_activity(users, userstatus, sessions)
    return last.agg(*_window_counts(F.col("lastactivity"), window_starts(as_of, cutoff)))


def latest_post_by_kind(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Per author: latest post overall and in public, private, direct/group channels.

    All posts count, tombstoned ones and those in unknown channels too. The
    posts are first reduced to one row per (author, channel), which shrinks
    the hot town-square channel before the join to ``channels``.
    """
    per_channel = posts.groupBy("userid", "channelid").agg(F.max("createat").alias("_last"))
    kinds = channels.select(F.col("id").alias("channelid"), F.col("type").alias("_type"))
    joined = per_channel.join(kinds, "channelid", "left")
    t = F.col("_type")
    return joined.groupBy("userid").agg(
        F.max("_last").alias("any_last"),
        F.max(F.when(t == "O", F.col("_last"))).alias("public_last"),
        F.max(F.when(t == "P", F.col("_last"))).alias("private_last"),
        F.max(F.when(~t.isin("O", "P"), F.col("_last"))).alias("direct_last"),
    )


def _recent(posts: DataFrame, starts: dict[str, int]) -> DataFrame:
    """Posts that fall in some window; no other can change a count."""
    return posts.where(F.col("createat") > F.lit(min(starts.values())))


def _posted(posts: DataFrame, channels: DataFrame | None, kind: str, as_of: int, cutoff: int) -> DataFrame:
    starts = window_starts(as_of, cutoff)
    posts = _recent(posts, starts)
    if channels is None:
        latest = posts.groupBy("userid").agg(F.max("createat").alias("any_last"))
    else:
        latest = latest_post_by_kind(posts, channels)
    return latest.agg(*_window_counts(F.col(f"{kind}_last"), starts))


def users_posted(posts: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """Authors whose latest post (any row, any channel) falls in each window."""
    return _posted(posts, None, "any", as_of, cutoff)


def users_posted_public(posts: DataFrame, channels: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """As :func:`users_posted`, over posts in channels of type O."""
    return _posted(posts, channels, "public", as_of, cutoff)


def users_posted_private(posts: DataFrame, channels: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """As :func:`users_posted`, over posts in channels of type P."""
    return _posted(posts, channels, "private", as_of, cutoff)


def users_posted_direct(posts: DataFrame, channels: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """As :func:`users_posted`, over channels of a type other than O and P (NULL excluded)."""
    return _posted(posts, channels, "direct", as_of, cutoff)


MATRIX_METRICS = (
    ("online", None),
    ("posted", "any"),
    ("posted in pubchan", "public"),
    ("posted in privchan", "private"),
    ("posted private", "direct"),
)


def user_activity_matrix(
    users: DataFrame,
    userstatus: DataFrame,
    sessions: DataFrame,
    posts: DataFrame,
    channels: DataFrame,
    as_of: int,
    cutoff: int,
) -> DataFrame:
    """The five activity rows, always all present, from one pass over posts."""
    starts = window_starts(as_of, cutoff)
    online = users_online(users, userstatus, sessions, as_of, cutoff).select(
        F.lit("online").alias("metric"), *[f"cnt_{w}" for w in WINDOWS]
    )
    latest = latest_post_by_kind(_recent(posts, starts), channels)
    aggs = []
    for _metric, kind in MATRIX_METRICS[1:]:
        for w in WINDOWS:
            aggs.append(F.count_if(F.col(f"{kind}_last") > F.lit(starts[w])).alias(f"{kind}_{w}"))
    wide = latest.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(metric).alias("metric"),
                    *[F.col(f"{kind}_{w}").alias(f"cnt_{w}") for w in WINDOWS],
                )
                for metric, kind in MATRIX_METRICS[1:]
            ]
        )
    )
    posted = wide.select(rows)
    return online.unionByName(posted)


def activity_history(posts: DataFrame, channels: DataFrame, as_of: int, opened: int) -> DataFrame:
    """The four posting counts of the activity matrix for every day from ``opened`` to ``as_of``.

    Both are taken as whole days (UTC). A row states how many users had posted
    by 00:00 of its day: in the day, week and calendar month before, and since
    ``opened``. Days without posts have rows, too. Channel types are today's.

    A post counts on a range of days. Posts are first reduced to the days on
    which each user posted in each kind of channel. In a user's order, each
    day's range is cut off where the next begins, so the ranges cover each day
    at most once; adding up their starts and ends then gives the numbers of
    users without matching posts and days.
    """
    first, last = (F.lit(from_ms(t).date()) for t in (opened, as_of))
    wanted = (F.col("createat") > ago(opened - opened % DAY_MS, months=1)) & (F.col("createat") <= as_of - as_of % DAY_MS)
    day = F.date_from_unix_date(F.ceil(F.col("createat") / DAY_MS).cast("int"))  # the first 00:00 that it is before, or at
    days = posts.where(wanted & F.col("userid").isNotNull()).select("userid", "channelid", day.alias("start")).distinct()
    kind = F.when(F.col("type") == "O", "public").when(F.col("type") == "P", "private").when(F.col("type").isNotNull(), "direct")
    kinds = channels.select(F.col("id").alias("channelid"), kind.alias("_kind"))
    both = F.explode(F.array_compact(F.array(F.lit("any"), "_kind"))).alias("kind")
    days = days.join(kinds, "channelid", "left").select("userid", "start", both).distinct()

    of_user = Window.partitionBy("userid", "kind").orderBy("start")
    month = F.add_months("start", 1)  # a day that the next month lacks counts until that month is over
    ends = {
        "day": F.date_add("start", 1),
        "week": F.date_add("start", 7),
        "month": F.when(F.dayofmonth(month) == F.dayofmonth("start"), month).otherwise(F.date_add(month, 1)),
    }
    days = days.withColumn("next", F.lead("start").over(of_user)).withColumn("before", F.lag("start").over(of_user))
    changes = []
    for w, end in ends.items():
        changes += [(w, F.greatest("start", first), 1), (w, F.greatest(F.least(end, "next"), first), -1)]
    new = (F.col("start") > first) & (F.col("before").isNull() | (F.col("before") <= first))
    changes.append(("cutoff", F.when(new, F.col("start")), 1))
    steps = F.array(*(F.struct(F.lit(w).alias("window"), at.alias("at"), F.lit(n).alias("n")) for w, at, n in changes))
    sums = days.select("kind", F.inline(steps)).groupBy("kind", "at").agg(*(F.sum(F.when(F.col("window") == w, F.col("n"))).alias(w) for w in WINDOWS))

    metrics = F.array(*(F.struct(F.lit(m).alias("metric"), F.lit(k).alias("kind")) for m, k in MATRIX_METRICS[1:]))
    calendar = posts.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("at"), metrics.alias("m")).select("at", F.inline("m"))
    so_far = Window.partitionBy("metric").orderBy("at")
    counts = (F.coalesce(F.sum(w).over(so_far), F.lit(0)).alias(f"cnt_{w}") for w in WINDOWS)
    return calendar.join(sums, ["kind", "at"], "left").select(F.col("at").alias("day"), "metric", *counts)


SUMMARY_PERIODS = (("24 hours", "day"), ("7 days", "week"), ("since cutoff", "cutoff"))


def _summary_frame(posts: DataFrame, as_of: int, cutoff: int) -> tuple[DataFrame, dict[str, int]]:
    starts = {"day": ago(as_of, days=1), "week": ago(as_of, days=7), "cutoff": cutoff}
    live = posts.where((F.col("deleteat") == 0) & (F.col("createat") > F.lit(min(starts.values()))))
    return live, starts


def posting_summary(posts: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """Distinct authors and live posts in the last day, week and since cutoff.

    Exact distinct counts in two aggregation levels: per author first
    (map-side combined, so a prolific author costs one row per partition),
    then across authors.
    """
    live, starts = _summary_frame(posts, as_of, cutoff)
    per_user = live.groupBy("userid").agg(
        *[F.count_if(F.col("createat") > F.lit(starts[w])).alias(w) for _p, w in SUMMARY_PERIODS]
    )
    totals = per_user.agg(
        *[
            F.count_if((F.col(w) > 0) & F.col("userid").isNotNull()).alias(f"u_{w}")
            for _p, w in SUMMARY_PERIODS
        ],
        *[F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(f"p_{w}") for _p, w in SUMMARY_PERIODS],
    )
    return _summary_rows(totals)


def approx_posting_summary(posts: DataFrame, as_of: int, cutoff: int, lg_k: int = 14) -> DataFrame:
    """:func:`posting_summary` with distinct authors estimated (DataSketches HLL).

    One aggregation level with compact sketches per window, so no
    per-author shuffle. Estimates are capped at the exact post count and
    are 0 for an empty window.
    """
    from chatkeep.plans.channels import distinct_estimate

    live, starts = _summary_frame(posts, as_of, cutoff)
    aggs = []
    for _p, w in SUMMARY_PERIODS:
        inside = F.col("createat") > F.lit(starts[w])
        n = F.count_if(inside)
        aggs += [
            distinct_estimate(F.when(inside, F.col("userid")), n, lg_k).alias(f"u_{w}"),
            n.cast("long").alias(f"p_{w}"),
        ]
    return _summary_rows(live.agg(*aggs))


def _summary_rows(totals: DataFrame) -> DataFrame:
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("period"),
                    F.col(f"u_{w}").cast("long").alias("users"),
                    F.col(f"p_{w}").cast("long").alias("posts"),
                )
                for label, w in SUMMARY_PERIODS
            ]
        )
    )
    return totals.select(rows)
