"""The reports that a site's settings list, each as one message ready to post.

``daily_reports`` and ``weekly_reports`` of :class:`chatkeep.config.Site` name
entries of :data:`REPORTS`. All are evaluated over one snapshot at the site's
``as_of``. Each runs on its own: one that fails leaves a message that says so.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.config import Site
from chatkeep.plans import activity, reports
from chatkeep.session import store
from chatkeep.sources.snapshot import Snapshot


class Report(NamedTuple):
    """How to compute a report, and the order of its lines."""

    rows: Callable[[Snapshot, Site], DataFrame]
    order: tuple[Column | str, ...] = ()


def _listed(column: str, values: list[str]) -> Column:
    return F.array_position(F.lit(values), F.col(column))


def report_modules() -> dict[str, Report]:
    """Every report that settings may list, by name."""
    return {
        "user_activity_matrix": Report(reports.activity_matrix, (_listed("metric", [m for m, _ in activity.MATRIX_METRICS]),)),
        "posting_summary": Report(
            lambda s, site: activity.posting_summary(s["posts"], site.as_of, site.cutoff),
            (_listed("period", [p for p, _ in activity.SUMMARY_PERIODS]),),
        ),
        "channel_activity": Report(lambda s, site: reports.channel_report(s, site)[0], (-F.col("cutoff_posts"), "channelid")),
        "channel_activity_totals": Report(lambda s, site: reports.channel_report(s, site)[1]),
        "top_reacted_posts": Report(reports.top_posts, (-F.col("cnt"), "postid")),
        "users_online": Report(lambda s, site: activity.users_online(s["users"], s["userstatus"], s["sessions"], site.as_of, site.cutoff)),
        "users_posted": Report(lambda s, site: activity.users_posted(s["posts"], site.as_of, site.cutoff)),
    }


def _body(report: Report, snap: Snapshot, site: Site) -> DataFrame:
    """The lines of a report, in order, as one text; '' if it has none."""
    rows = report.rows(snap, site)
    cells = [F.concat(F.lit("|"), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in rows.columns]
    order = [(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(report.order)]
    lines = rows.select(F.struct(*order, F.concat(*cells, F.lit("|")).alias("line")).alias("row"))
    ordered = F.transform(F.array_sort(F.collect_list("row")), lambda r: r["line"])
    return lines.agg(F.array_join(ordered, "\n").alias("body"))


def configured_reports(spark: SparkSession, snap: Snapshot, site: Site) -> DataFrame:
    """One row for each listed report: position, report, marker, failed and body.

    Daily reports come first, weekly ones follow if ``site.week`` is set. The
    marker tells the upkeep when the posted message may go. A report fails if
    its name is unknown, a table that it reads is missing, or its job breaks.
    """
    listed = [(name, reports.DAILY_MARKER) for name in site.daily_reports]
    if site.week:
        listed += [(name, reports.WEEKLY_MARKER) for name in site.weekly_reports]
    known, parts = report_modules(), []
    for position, (name, marker) in enumerate(listed, 1):
        try:
            if name not in known:
                raise ValueError(f"there is no report named {name!r}")
            body, failed = store(_body(known[name], snap, site), "report"), False
        except Exception as exc:  # whatever breaks one report must not stop the others
            body, failed = spark.createDataFrame([(reports.failure(exc),)], "body string"), True
            marker = reports.ERROR_MARKER
        row = (F.lit(position).alias("position"), F.lit(name).alias("report"), F.lit(marker).alias("marker"), F.lit(failed).alias("failed"))
        parts.append(body.select(*row, "body"))
    out = spark.createDataFrame([], "position int, report string, marker string, failed boolean, body string")
    for part in parts:
        out = out.unionByName(part)
    return out


def write_messages(messages: DataFrame, path: str) -> None:
    """Write the reports as JSON lines with the text to post, which starts with the marker."""
    text = F.concat_ws("\n", "marker", "body")
    messages.select("position", "report", "failed", text.alias("text")).write.mode("errorifexists").json(path)
