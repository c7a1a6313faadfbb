"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each query sits in a ``.sql`` file beside the job's module, named for what
it computes, with ``{name}`` placeholders for site parameters. The tests
run them over the same Parquet tables and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from chatkeep.config import SAMPLE_SITE, Site
from chatkeep.functions.timewin import ago, floor_second

_SQL_DIRS = ("plans/sql", "plans/maintenance/sql")


def _discover() -> dict[str, str]:
    root = resources.files("chatkeep")
    found = {}
    for d in _SQL_DIRS:
        for entry in root.joinpath(d).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = f"{d}/{entry.name}"
    return dict(sorted(found.items()))


# Query name -> SQL file (relative to the chatkeep package).
ORACLE_FILES: dict[str, str] = _discover()


def parameters(site: Site) -> dict[str, object]:
    """Values substituted into the SQL: window starts and site settings."""
    a = site.as_of
    return {
        "as_of": a,
        "as_of_sec": floor_second(a),
        "cutoff": site.cutoff,
        "opened": site.opened,
        "ago_day": ago(a, days=1),
        "ago_week": ago(a, days=7),
        "ago_month": ago(a, months=1),
        "ago_2d": ago(a, days=2),
        "ago_14d": ago(a, days=14),
        "ago_31d": ago(a, days=31),
        "ago_91d": ago(a, days=91),
        "ago_6m": ago(a, months=6),
        "ago_12m": ago(a, months=12),
        "ago_48m": ago(a, months=48),
        "team_suffix": site.team_suffix,
        "min_posts": site.min_posts,
        "base_url": site.base_url.rstrip("/"),
        "top_k": site.top_k,
        "sentinel": site.sentinel,
        "bot_user": site.bot_user,
        "managed_team": site.managed_team,
        "club_min": site.club_min,
        "banned": ", ".join(f"'{b}'" for b in site.banned) or "NULL",
        "ignored": ", ".join(f"'{b}'" for b in site.ignored) or "NULL",
        **_rule_parameters(site),
    }


def _rule_parameters(site: Site) -> dict[str, object]:
    if not site.membership_rules:
        return {"rule_badge": "", "rule_include": "", "rule_exclude": "", "rule_users": "NULL"}
    r = site.membership_rules[0]
    return {
        "rule_badge": r.badge,
        "rule_include": r.include_channel,
        "rule_exclude": r.exclude_channel or "",
        "rule_users": ", ".join(f"'{u}'" for u in r.exclude_users) or "NULL",
    }


def oracle_sql(name: str, site: Site = SAMPLE_SITE) -> str:
    """The expected-result SQL of job ``name`` for ``site``."""
    text = resources.files("chatkeep").joinpath(ORACLE_FILES[name]).read_text()
    return Template(text).safe_substitute(parameters(site))


def oracle_queries(site: Site = SAMPLE_SITE) -> dict[str, str]:
    """Every job with expected-result SQL, by name."""
    return {name: oracle_sql(name, site) for name in ORACLE_FILES}
