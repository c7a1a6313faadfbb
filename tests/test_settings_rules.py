"""Upkeep rules on history, settings and membership tables: each hits some rows and spares others.

All rows are made up. In every table, rows marked with a rule's name are those it must hit.
"""

from functools import cache

import pytest

from chatkeep.config import SAMPLE_SITE
from chatkeep.plans.maintenance.rules import RULES_BY_NAME, effect
from chatkeep.schema import columns_of

from .rows import AS_OF, DAY, post, snapshot

OLD, EDGE, NEW = AS_OF - 31 * DAY - 1, AS_OF - 31 * DAY, AS_OF - DAY
MEMBER = {"userid": "u1", "schemeuser": True, "schemeadmin": False, "schemeguest": False}
PREF = {"userid": "u1", "value": "true"}

# Table to (row, names of the rules that hit it).
ROWS = {
    "audits": [({"id": "a", "createat": OLD}, "expire_audits"), ({"id": "b", "createat": EDGE}, ""), ({"id": "c"}, "")],
    "jobs": [
        ({"id": "a", "createat": OLD, "status": "success"}, "expire_jobs"),
        ({"id": "b", "createat": OLD, "status": "error"}, ""),
        ({"id": "c", "createat": NEW, "status": "success"}, ""),
        ({"id": "d", "createat": OLD}, ""),
    ],
    "linkmetadata": [({"hash": 1, "timestamp": OLD}, "expire_linkmetadata"), ({"hash": 2, "timestamp": NEW}, ""), ({"hash": 3}, "")],
    "channelmemberhistory": [
        ({"channelid": "c1", "userid": "u1", "leavetime": OLD}, "expire_member_history"),
        ({"channelid": "c1", "userid": "u1", "leavetime": NEW}, ""),
        ({"channelid": "c1", "userid": "u1", "jointime": OLD}, ""),
        ({"channelid": "gone", "userid": "u1"}, "orphan_member_history"),
        ({"channelid": "c1", "userid": "gone"}, "orphan_member_history"),
    ],
    "drafts": [
        ({"userid": "u1", "message": "m", "deleteat": 5}, "purge_deleted_drafts"),
        ({"userid": "u1", "message": "", "deleteat": 0}, "purge_deleted_drafts"),
        ({"userid": "u1", "message": " ", "deleteat": 0}, ""),
        ({"userid": "u1", "message": "m"}, ""),
    ],
    "teammembers": [
        (MEMBER | {"teamid": "t1", "deleteat": 5}, "purge_deleted_teammembers"),
        (MEMBER | {"teamid": "t2", "deleteat": 0, "schemeuser": False}, "purge_deleted_teammembers"),
        (MEMBER | {"teamid": "t3", "deleteat": 0, "schemeuser": False, "schemeguest": None}, ""),
        (MEMBER | {"teamid": "t4"}, ""),
        (MEMBER | {"teamid": "t1", "deleteat": 0, "userid": "gone"}, "orphan_teammembers"),
    ],
    "usergroups": [({"id": "g1", "deleteat": 0}, ""), ({"id": "g2", "deleteat": 5}, "purge_deleted_usergroups"), ({"id": "g3"}, "")],
    "groupmembers": [
        ({"groupid": "g1", "userid": "u1", "deleteat": 0}, ""),
        ({"groupid": "g1", "userid": "u2", "deleteat": 5}, "purge_deleted_groupmembers"),
        ({"groupid": "gone", "userid": "u1"}, "orphan_groupmembers"),
        ({"groupid": "g1", "userid": "gone"}, "orphan_groupmembers"),
    ],
    "commands": [
        ({"id": "a", "teamid": "t1", "deleteat": 0}, ""),
        ({"id": "b", "teamid": "t1", "deleteat": 5}, "purge_deleted_commands"),
        ({"id": "c", "teamid": "gone", "deleteat": 0}, "orphan_commands"),
        ({"id": "d"}, ""),
    ],
    "outgoingwebhooks": [({"id": "a", "deleteat": 5}, "purge_deleted_outgoing_hooks"), ({"id": "b", "deleteat": 0}, ""), ({"id": "c"}, "")],
    "incomingwebhooks": [({"id": "a", "deleteat": 5}, "purge_deleted_incoming_hooks"), ({"id": "b", "deleteat": 0}, ""), ({"id": "c"}, "")],
    "postspriority": [({"postid": "p1"}, ""), ({"postid": "gone"}, "orphan_post_priorities"), ({}, "")],
    "postacknowledgements": [
        ({"postid": "p1", "userid": "u1"}, ""),
        ({"postid": "gone", "userid": "u1"}, "orphan_acknowledgements"),
        ({"postid": "p1", "userid": "gone"}, "orphan_acknowledgements"),
    ],
    "sidebarcategories": [
        ({"id": "s1", "userid": "u1", "teamid": "t1", "type": "channels", "sorting": "alpha"}, "reset_sidebar_sorting"),
        ({"id": "s2", "userid": "u1", "teamid": "t1", "type": "channels", "sorting": ""}, ""),
        ({"id": "s3", "userid": "u1", "teamid": "t1", "type": "channels"}, ""),
        ({"id": "s4", "userid": "u1", "teamid": "t1", "type": "custom", "sorting": "alpha"}, ""),
        ({"id": "s5", "userid": "gone", "teamid": "t1", "type": "custom"}, "orphan_sidebar_categories"),
        ({"id": "s6", "userid": "u1", "teamid": "gone", "type": "custom"}, "orphan_sidebar_categories"),
    ],
    "sidebarchannels": [
        ({"channelid": "c1", "userid": "u1", "categoryid": "s1"}, "clear_sidebar_order"),
        ({"channelid": "c1", "userid": "u1", "categoryid": "s4"}, ""),
        ({"channelid": "gone", "userid": "u1", "categoryid": "s4"}, "orphan_sidebar_channels"),
        ({"channelid": "c1", "userid": "u1", "categoryid": "gone"}, "orphan_sidebar_channels"),
    ],
    "preferences": [
        ({"userid": "gone", "category": "theme", "name": ""}, "orphan_preferences"),
        (PREF | {"category": "theme", "name": "gone"}, ""),
        (PREF | {"category": "direct_channel_show", "name": "u2"}, ""),
        (PREF | {"category": "direct_channel_show", "name": "c1"}, "orphan_pref_direct_channel"),
        (PREF | {"category": "channel_approximate_view_time", "name": "c1"}, ""),
        (PREF | {"category": "channel_approximate_view_time", "name": ""}, ""),
        (PREF | {"category": "channel_approximate_view_time", "name": "gone"}, "orphan_pref_view_time"),
        (PREF | {"category": "favorite_channel", "name": "c1"}, ""),
        (PREF | {"category": "favorite_channel", "name": ""}, "orphan_pref_favorite"),
        (PREF | {"category": "flagged_post", "name": "p1"}, ""),
        (PREF | {"category": "flagged_post", "name": "c1"}, "orphan_pref_flagged"),
        (PREF | {"category": "group_channel_show", "name": "g1"}, ""),
        (PREF | {"category": "group_channel_show", "name": "gone"}, ""),
        (PREF | {"category": "group_channel_show", "name": "c1"}, "fix_group_channel_prefs"),
    ],
}
RULES = sorted({name for rows in ROWS.values() for _, name in rows if name})


@cache
def tables(spark):
    parents = {
        "users": [{"id": "u1"}, {"id": "u2"}],
        "teams": [{"id": "t1"}],
        "channels": [{"id": "c1", "type": "O"}, {"id": "g1", "type": "G"}, {"id": "x", "type": None}],
        "posts": [post("p1")],
    }
    return snapshot(spark, **parents, **{name: [row for row, _ in rows] for name, rows in ROWS.items()})


@pytest.mark.parametrize("name", RULES)
def test_rule_hits_its_rows_alone(spark, name):
    table = RULES_BY_NAME[name].table
    full = [(tuple(row.get(c) for c in columns_of(table)), rule) for row, rule in ROWS[table]]
    want = [row for row, rule in full if rule == name]
    if name == "reset_sidebar_sorting":
        want = [(*row[:-1], "") for row in want]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in effect(name, tables(spark), SAMPLE_SITE).collect())
    assert 0 < len(want) < len(full)
