"""Job parameters.

:class:`Site` gathers what the reports, badge and upkeep jobs need to know
about one chat server: the as-of instant, the report cutoff, the archive
account that inherits content, the managing bot and team, and the badge
rules. :data:`SAMPLE_SITE` holds the settings of the sample snapshots the
command line and the tests run on.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields, replace

from chatkeep.functions.timewin import to_ms


@dataclass(frozen=True)
class MembershipRule:
    """Badge for the members of one channel who are not in a second one."""

    badge: str
    include_channel: str
    exclude_channel: str | None = None
    exclude_users: tuple[str, ...] = ()


@dataclass(frozen=True)
class StaticBadge:
    """Badge for a fixed list of users."""

    badge: str
    user_ids: tuple[str, ...] = ()


# Post-count tier thresholds, highest first: the club tiers need club
# membership conditions, the general tiers apply to every other author.
CLUB_TIERS: tuple[int, ...] = (50000, 20000, 10000, 5000, 2000)
GENERAL_TIERS: tuple[int, ...] = (1000, 500, 200, 100, 50, 10, 1)


@dataclass(frozen=True)
class Site:
    as_of: int = to_ms("2025-07-01T00:00:00")
    cutoff: int = to_ms("2024-10-01T00:00:00")
    opened: int = to_ms("2020-02-15T00:00:00")  # the server's start, for histories
    # Reports.
    team_suffix: str = "-study"
    min_posts: int = 2
    base_url: str = "https://chat.example.org"
    top_k: int = 30
    daily_reports: tuple[str, ...] = ("channel_activity", "user_activity_matrix", "posting_summary")
    weekly_reports: tuple[str, ...] = ("top_reacted_posts",)
    week: bool = True  # whether the weekly reports are due
    # Badges and the posters' club.
    banned: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()
    club_min: int = 2000
    club_tiers: tuple[int, ...] = CLUB_TIERS
    general_tiers: tuple[int, ...] = GENERAL_TIERS
    bot_ids: tuple[str, ...] = ()
    self_id: str | None = None
    pre_badges: tuple[StaticBadge, ...] = ()
    membership_rules: tuple[MembershipRule, ...] = ()
    post_badges: tuple[StaticBadge, ...] = ()
    # Upkeep.
    sentinel: str = ""
    bot_user: str = ""
    managed_team: str = ""
    archive_dir: str = ""  # where posts are kept that the upkeep deletes for good
    dry_run: bool = True
    enforce_policy: bool = False
    expire_system: bool = False
    expire_marked: bool = False
    # File reconciliation.
    min_files: int = 3
    protected_prefixes: tuple[str, ...] = ("brand/", "plugins/")
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "Site":
        return replace(self, **changes)


def read_site(path: str) -> Site:
    """A site's settings from a JSON file with the fields of :class:`Site`.

    ``as_of``, ``cutoff`` and ``opened`` are times such as ``2025-07-01T00:00:00`` (UTC).
    An unknown field is an error.
    """
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    unknown = sorted(set(given) - {f.name for f in fields(Site)})
    if unknown:
        raise ValueError(f"unknown settings in {path}: {', '.join(unknown)}")
    for name in ("as_of", "cutoff", "opened"):
        if isinstance(given.get(name), str):
            given[name] = to_ms(given[name])
    given = {k: tuple(v) if isinstance(v, list) else v for k, v in given.items()}
    for name, kind in (("membership_rules", MembershipRule), ("pre_badges", StaticBadge), ("post_badges", StaticBadge)):
        given[name] = tuple(kind(**{k: tuple(v) if isinstance(v, list) else v for k, v in x.items()}) for x in given.get(name, ()))
    return Site(**given)


# Settings of the deployment the sample snapshots were exported from.
SAMPLE_SITE = Site(
    bot_ids=("tbq7tazhi9qei8yft5i4f48x7o", "89srb477cyqwgtues6whubh94n", "ksxu33dkx1ybmkau16ht4atsnb", "qzk7pdcxp5ubqpxm9hkjxn95mb"),
    banned=("89srb477cyqwgtues6whubh94n",),
    ignored=("n7b89ecoyq8cnd3kypdtked6qa",),
    sentinel="iixcobrpogo6grdcaqz74yidcb",
    bot_user="tbq7tazhi9qei8yft5i4f48x7o",
    managed_team="a14y64kwnfz3b1hnh54p6aiokc",
    self_id="tbq7tazhi9qei8yft5i4f48x7o",
    membership_rules=(
        MembershipRule(
            badge="regular",
            include_channel="k1kfx8qmsw3dj9o6y99g63o1jj",
            exclude_channel="orpn7fi4qsgsex84oyhraek59n",
            exclude_users=("n7b89ecoyq8cnd3kypdtked6qa",),
        ),
    ),
)
