"""The daily and weekly report jobs.

Every report module is evaluated at one ``as_of`` over one snapshot. The
numbers come out in long form ``(report, label, measure, value)`` for
storage and comparison, and each module can also be rendered as Markdown
table lines for posting into a chat channel. The first line of a posted
report carries an expiry marker, so the upkeep job removes old reports:
daily reports after a week, weekly ones after a month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatkeep.config import Site
from chatkeep.functions.timewin import from_ms
from chatkeep.plans import activity, channels
from chatkeep.plans.maintenance.rules import marker
from chatkeep.session import store
from chatkeep.sources.snapshot import Snapshot

DAILY_MARKER = marker("AUTODELETE-WEEK")
WEEKLY_MARKER = marker("AUTODELETE-MONTH")
ERROR_MARKER = marker("AUTODELETE-DAY")

def activity_matrix(snap: Snapshot, site: Site) -> DataFrame:
    """The user activity matrix at the site's as_of and cutoff."""
    return activity.user_activity_matrix(
        snap["users"], snap["userstatus"], snap["sessions"], snap["posts"], snap["channels"], site.as_of, site.cutoff
    )


def channel_report(snap: Snapshot, site: Site) -> tuple[DataFrame, DataFrame]:
    """The channel activity rows and their totals line."""
    counts = channels.channel_window_counts(snap["posts"], snap["channels"], snap["teams"], site.as_of, site.cutoff)
    rows = channels.channel_activity(counts, site.team_suffix, site.min_posts)
    return rows, channels.channel_activity_totals(rows)


def top_posts(snap: Snapshot, site: Site) -> DataFrame:
    """The most-reacted recent public posts."""
    return channels.top_reacted_posts(
        snap["reactions"], snap["posts"], snap["channels"], snap["teams"], site.as_of, site.base_url, site.top_k
    )


def _long(df: DataFrame, report: str, label: Column, measures: list[str]) -> DataFrame:
    wide = df.select(label.alias("label"), *[F.col(m).cast("long").alias(m) for m in measures])
    return wide.unpivot("label", measures, "measure", "value").select(
        F.lit(report).alias("report"), "label", "measure", F.col("value").cast("long")
    )


def user_activity_rows(snap: Snapshot, site: Site) -> DataFrame:
    """The activity matrix in long form."""
    m = activity_matrix(snap, site).select(
        "metric", *[F.col(f"cnt_{w}").alias(w) for w in activity.WINDOWS]
    )
    return _long(m, "user_activity", F.col("metric"), list(activity.WINDOWS))


def channel_activity_rows(snap: Snapshot, site: Site) -> DataFrame:
    """The channel activity report and its totals in long form."""
    rows, totals = channel_report(snap, site)
    label = F.concat(F.col("team"), F.lit("|"), F.col("channel"))
    per_channel = _long(rows, "channel_activity", label, channels.COUNT_COLUMNS)
    post_cols = [f"{w}_posts" for w in channels.CHANNEL_WINDOWS]
    total = _long(totals, "channel_activity", F.lit("TOTAL"), post_cols)
    return per_channel.unionByName(total)


def top_reacted_rows(snap: Snapshot, site: Site) -> DataFrame:
    """The most-reacted posts in long form (label = link)."""
    return _long(top_posts(snap, site), "top_reacted_posts", F.col("url"), ["cnt"])


DAILY_MODULES: dict[str, Callable[[Snapshot, Site], DataFrame]] = {
    "user_activity": user_activity_rows,
    "channel_activity": channel_activity_rows,
}
WEEKLY_MODULES: dict[str, Callable[[Snapshot, Site], DataFrame]] = {
    "top_reacted_posts": top_reacted_rows,
}


def failure(exc: Exception) -> str:
    """What went wrong in a report, in one line."""
    return f"{type(exc).__name__}: {exc}".split("\n", 1)[0]


def report_rows(snap: Snapshot, site: Site, weekly: bool = False) -> DataFrame:
    """All numbers of the daily (and with ``weekly`` the weekly) reports.

    Each module runs on its own. One that fails leaves a row with the label
    ERROR, the reason as its measure and no value.
    """
    modules = DAILY_MODULES | (WEEKLY_MODULES if weekly else {})
    out = None
    for name, build in modules.items():
        try:
            part = store(build(snap, site), "report")
        except Exception as exc:  # a broken module must not stop the others
            part = snap.spark.createDataFrame([(name, "ERROR", failure(exc), None)], "report string, label string, measure string, value long")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ Markdown lines


def _cells(*cols: Column) -> Column:
    return F.concat(F.lit("|"), F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]), F.lit("|"))


def _header(spark, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(0, i, t) for i, t in enumerate(lines)], "_part int, _k0 long, line string")


def user_activity_lines(snap: Snapshot, site: Site) -> DataFrame:
    """The activity matrix as Markdown lines."""
    day = from_ms(site.cutoff).date().isoformat()
    head = _header(
        snap.spark,
        [
            "#user_activity People who were online or wrote",
            "",
            f"|What they did|1 day|1 week|1 month|From {day} on|",
            "|:---|---:|---:|---:|---:|",
        ],
    )
    m = activity_matrix(snap, site)
    order = F.array_position(F.array(*[F.lit(x) for x, _ in activity.MATRIX_METRICS]), F.col("metric"))
    body = m.select(
        F.lit(1).alias("_part"),
        order.cast("long").alias("_k0"),
        _cells(F.col("metric"), *[F.col(f"cnt_{w}") for w in activity.WINDOWS]).alias("line"),
    )
    return head.unionByName(body)


def channel_activity_lines(snap: Snapshot, site: Site) -> DataFrame:
    """The channel activity report as Markdown lines with a totals line."""
    day = from_ms(site.cutoff).date().isoformat()
    head = _header(
        snap.spark,
        [
            "#channel_activity Messages and authors in the busiest course channels",
            "",
            f"|Team|Channel|Messages from {day} on|Authors|Messages, 1 month|Authors|Messages, 1 week|Authors|Messages, 1 day|Authors|",
            "|---|---|---:|---:|---:|---:|---:|---:|---:|---:|",
        ],
    )
    rows, totals = channel_report(snap, site)
    body = rows.select(
        F.lit(1).alias("_part"),
        (-F.col("cutoff_posts")).alias("_k0"),
        _cells(F.col("team"), F.col("channel"), *[F.col(c) for c in channels.COUNT_COLUMNS]).alias("line"),
    )
    bold = [F.concat(F.lit("**"), F.col(f"{w}_posts").cast("string"), F.lit("**")) for w in channels.CHANNEL_WINDOWS]
    blank = F.lit("")
    foot = totals.select(
        F.lit(2).alias("_part"),
        F.lit(0).cast("long").alias("_k0"),
        _cells(blank, F.lit("**All channels**"), bold[0], blank, bold[1], blank, bold[2], blank, bold[3], blank).alias("line"),
    )
    return head.unionByName(body).unionByName(foot)


def top_reacted_lines(snap: Snapshot, site: Site) -> DataFrame:
    """The most-reacted posts as Markdown lines with links."""
    head = _header(
        snap.spark,
        [
            f"#top_reacted_posts The {site.top_k} public messages of the past half year that drew the most reactions",
            "",
            "|Message|Reactions|",
            "|---|---:|",
        ],
    )
    top = top_posts(snap, site)
    body = top.select(
        F.lit(1).alias("_part"),
        (-F.col("cnt")).alias("_k0"),
        _cells(F.concat(F.lit("["), F.col("channelname"), F.lit("]("), F.col("url"), F.lit(")")), F.col("cnt")).alias(
            "line"
        ),
    )
    return head.unionByName(body)


LINE_MODULES: dict[str, Callable[[Snapshot, Site], DataFrame]] = {
    "channel_activity": channel_activity_lines,
    "user_activity": user_activity_lines,
    "top_reacted_posts": top_reacted_lines,
}


def write_report(lines: DataFrame, path: str, prefix: str) -> None:
    """Write report lines in order as text; the first line gets ``prefix``."""
    first = (F.col("_part") == 0) & (F.col("_k0") == 0)
    lead = F.lit(prefix + " ") if prefix else F.lit("")
    out = lines.withColumn("line", F.when(first, F.concat(lead, F.col("line"))).otherwise(F.col("line")))
    out.orderBy("_part", "_k0", "line").select("line").write.mode("errorifexists").text(path)


def run_reports(snap: Snapshot, site: Site, out_dir: str, weekly: bool = False) -> dict[str, str]:
    """Render and write every module; return module name to status.

    A failing module is written as an error report and the others still
    run. Inputs are never modified.
    """
    jobs = [(n, DAILY_MARKER) for n in ("channel_activity", "user_activity")]
    if weekly:
        jobs += [("top_reacted_posts", WEEKLY_MARKER)]
    status = {}
    spark = snap.spark
    for name, prefix in jobs:
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            write_report(LINE_MODULES[name](snap, site), path, prefix)
            status[name] = "ok"
        except Exception as exc:  # a broken module must not stop the others
            text = f"{ERROR_MARKER} The report {name} could not be made\n```\n{failure(exc)}\n```"
            spark.createDataFrame([(text,)], "line string").write.mode("errorifexists").text(f"{path}-error")
            status[name] = "error"
    return status


def report_lines(snap: Snapshot, site: Site, weekly: bool = False) -> DataFrame:
    """The posted reports as (report, line_no, line), line_no from 1 per report.

    Daily reports get the one-week expiry marker on their first line and
    weekly ones the one-month marker. Line numbers come from a global
    sorted position minus each report's first position, so no report is
    gathered into one task.
    """
    from chatkeep.operators import with_position

    jobs = [("channel_activity", DAILY_MARKER), ("user_activity", DAILY_MARKER)]
    if weekly:
        jobs.append(("top_reacted_posts", WEEKLY_MARKER))
    parts = None
    for i, (name, prefix) in enumerate(jobs):
        lines = LINE_MODULES[name](snap, site)
        first = (F.col("_part") == 0) & (F.col("_k0") == 0)
        lines = lines.select(
            F.lit(name).alias("report"),
            F.lit(i).alias("_r"),
            "_part",
            "_k0",
            F.when(first, F.concat(F.lit(prefix + " "), F.col("line"))).otherwise(F.col("line")).alias("line"),
        )
        parts = lines if parts is None else parts.unionByName(lines)
    ranked = with_position(parts, [F.col("_r"), F.col("_part"), F.col("_k0"), F.col("line")], "_pos")
    starts = ranked.groupBy("report").agg(F.min("_pos").alias("_first"))
    return (
        ranked.join(starts, "report")
        .select("report", (F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"), "line")
        .orderBy("report", "line_no")
    )
