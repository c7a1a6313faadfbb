"""Removal notices against running the policy rules day by day."""

import pytest

from chatkeep.config import SAMPLE_SITE
from chatkeep.functions.timewin import DAY_MS, ago, from_ms
from chatkeep.plans.maintenance.rules import effect
from chatkeep.plans.retention import removal_notices
from chatkeep.session import prepare
from chatkeep.sources.snapshot import read_snapshot

from .conftest import data_dir
from .rows import AS_OF, post, snapshot

RULES = ("purge_unverified_users", "purge_idle_guests", "purge_dormant_users")


def made_up(spark):
    """Accounts whose times lie around the limits of each rule, half a day apart and at the very limit."""
    edges = [k * DAY_MS // 2 + e for k in range(-1, 10) for e in (-1000, 0, 1)]
    users, posts = [], []
    for i, edge in enumerate(edges):
        account = {"roles": "system_user", "emailverified": True}
        times = {"quiet": ago(AS_OF, days=31), "guest": ago(AS_OF, days=91), "dormant": ago(AS_OF, months=48), "writer": ago(AS_OF, days=60)}
        for kind, limit in times.items():
            user = account | {"id": f"{kind}{i}", "username": f"{kind} {i}", "updateat": limit + (edge if kind != "writer" else 0)}
            user["emailverified"] = kind not in ("quiet", "writer")
            user["roles"] = "system_guest" if kind == "guest" else "system_user"
            users.append(user)
        posts.append(post(f"p{i}", userid=f"writer{i}", createat=ago(AS_OF, days=31) + edge))
    return snapshot(spark, users=users, userstatus=[], sessions=[], posts=posts)


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_notices_equal_daily_runs(spark, source):
    prepare(spark)
    s = made_up(spark) if source == "made up" else read_snapshot(spark, data_dir("sf0.01"), ["users", "userstatus", "sessions", "posts"])
    days, want = (3 if source == "made up" else 1), {}
    for n in range(days + 1):
        site = SAMPLE_SITE.with_(as_of=SAMPLE_SITE.as_of + n * DAY_MS)
        for rule in RULES:
            for r in effect(rule, s, site).select("id").collect():
                want.setdefault(r.id, (from_ms(site.as_of).date(), rule))
    written = {r.userid: r["count"] for r in s["posts"].groupBy("userid").count().collect()}
    names = {r.id: (r.username, r.email) for r in s["users"].collect()}
    got = removal_notices(s["users"], s["userstatus"], s["sessions"], s["posts"], SAMPLE_SITE.as_of, days).collect()
    assert {r.userid: (r.due, r.rule) for r in got} == want
    assert len({r for _, r in want.values()}) == 3
    assert source == "sample" or len({d for d, _ in want.values()}) == 4
    assert all((r.username, r.email, r.posts) == (*names[r.userid], written.get(r.userid, 0)) for r in got)
