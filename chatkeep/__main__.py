"""Command line: run one job on a snapshot folder.

    python -m chatkeep JOB SNAPSHOT_DIR [--output DIR] [--show N] [options]

JOB is any function of :mod:`chatkeep.entrypoints`, ``reports`` to write
the Markdown report lines, or ``badges`` to write the badge list, the
leaderboard lines and the membership actions. ``--output`` writes the result as Parquet (for
``reports``, the text files; for ``nightly_maintenance --apply``, the clean
snapshot).
"""

from __future__ import annotations

import argparse
import sys

from chatkeep import entrypoints
from chatkeep.config import SAMPLE_SITE, Site, read_site
from chatkeep.functions.timewin import to_ms
from chatkeep.session import build_session, prepare


def _site(args: argparse.Namespace) -> Site:
    site = read_site(args.site) if args.site else SAMPLE_SITE
    changes = {}
    if args.as_of:
        changes["as_of"] = to_ms(args.as_of)
    if args.cutoff:
        changes["cutoff"] = to_ms(args.cutoff)
    for flag in ("enforce_policy", "expire_system", "expire_marked"):
        if getattr(args, flag):
            changes[flag] = True
    if args.apply:
        changes["dry_run"] = False
        changes["extra"] = {"output_dir": args.output}
    return site.with_(**changes) if changes else site


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and return the exit status."""
    p = argparse.ArgumentParser(prog="chatkeep", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("snapshot_dir")
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=0)
    p.add_argument("--master")
    p.add_argument("--as-of", dest="as_of")
    p.add_argument("--cutoff")
    p.add_argument("--site", help="JSON file with the site's settings (default: the sample site)")
    p.add_argument("--state", help="work folder of nightly_maintenance and the streams; name it again to resume")
    p.add_argument("--weekly", action="store_true", help="reports: add the weekly set")
    p.add_argument("--apply", action="store_true", help="nightly_maintenance: write the clean snapshot")
    p.add_argument("--enforce-policy", dest="enforce_policy", action="store_true")
    p.add_argument("--expire-system", dest="expire_system", action="store_true")
    p.add_argument("--expire-marked", dest="expire_marked", action="store_true")
    args = p.parse_args(argv)
    if args.apply and not args.output:
        p.error("--apply needs --output")

    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    site = _site(args)
    if args.job == "reports":
        from chatkeep.plans.reports import run_reports

        if not args.output:
            p.error("reports needs --output")
        snap = entrypoints.load(spark, args.snapshot_dir)
        status = run_reports(snap, site, args.output, weekly=args.weekly)
        print(status)
        return 0 if all(v == "ok" for v in status.values()) else 1
    if args.job == "messages":
        from chatkeep.plans.messages import write_messages

        if not args.output:
            p.error("messages needs --output")
        write_messages(entrypoints.configured_reports(spark, args.snapshot_dir, site), args.output)
        return 0
    if args.job == "badges":
        from chatkeep.plans.badges import run_badges

        if not args.output:
            p.error("badges needs --output")
        snap = entrypoints.load(spark, args.snapshot_dir, "posts", "users", "channelmembers")
        run_badges(snap["posts"], snap["users"], snap["channelmembers"], site, args.output)
        return 0
    job = getattr(entrypoints, args.job, None)
    if job is None or args.job.startswith("_") or args.job in ("load", "rule_effect"):
        p.error(f"unknown job {args.job!r}")
    more = {"state_dir": args.state} if args.state else {}
    if args.job == "nightly_maintenance":
        more["every_table"] = True
    result = job(spark, args.snapshot_dir, site, **more)
    if args.output and not args.apply:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.output:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
