"""Fixed schemas of the chat-server snapshot tables.

Snapshots are read with these schemas instead of inferring them, so a job
fails early on a wrong export and every run sees the same types. Columns a
job does not name pass through untouched; tables may carry more columns
than listed here when read without a schema.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL per table. Times are epoch milliseconds (UTC); '' in an id
# column means "no reference" and is distinct from NULL.
TABLE_DDL: dict[str, str] = {
    "teams": (
        "id string, name string, displayname string, type string, createat bigint, "
        "updateat bigint, deleteat bigint, lastteamiconupdate bigint"
    ),
    "users": (
        "id string, username string, nickname string, email string, emailverified boolean, "
        "roles string, locale string, createat bigint, updateat bigint, deleteat bigint"
    ),
    "userstatus": (
        "userid string, status string, manual boolean, lastactivityat bigint, dndendtime bigint"
    ),
    "sessions": (
        "id string, userid string, createat bigint, lastactivityat bigint, expiresat bigint, "
        "deviceid string, isoauth boolean"
    ),
    "channels": (
        "id string, teamid string, type string, name string, displayname string, header string, "
        "purpose string, creatorid string, createat bigint, updateat bigint, deleteat bigint, "
        "lastpostat bigint, lastrootpostat bigint, totalmsgcount bigint, totalmsgcountroot bigint"
    ),
    "channelmembers": (
        "channelid string, userid string, roles string, msgcount bigint, msgcountroot bigint, "
        "mentioncount bigint, lastviewedat bigint, schemeuser boolean, schemeadmin boolean, "
        "schemeguest boolean"
    ),
    "posts": (
        "id string, userid string, channelid string, rootid string, originalid string, "
        "type string, message string, props string, fileids string, ispinned boolean, "
        "createat bigint, updateat bigint, deleteat bigint, editat bigint, hashtags string"
    ),
    "reactions": (
        "postid string, userid string, emojiname string, createat bigint, updateat bigint, "
        "deleteat bigint, channelid string"
    ),
    "threads": (
        "postid string, channelid string, replycount bigint, lastreplyat bigint, "
        "participants string, threaddeleteat bigint"
    ),
    "fileinfo": (
        "id string, creatorid string, postid string, channelid string, createat bigint, "
        "updateat bigint, deleteat bigint, path string, thumbnailpath string, "
        "previewpath string, name string, extension string, size bigint, mimetype string"
    ),
    "emoji": (
        "id string, creatorid string, name string, createat bigint, updateat bigint, "
        "deleteat bigint"
    ),
    "storagefiles": "path string, is_dir boolean, size bigint, modtime bigint",
    # Tables of a full server export that the upkeep rules also maintain
    # when they are present. Only the columns the rules use are fixed.
    "publicchannels": (
        "id string, deleteat bigint, teamid string, displayname string, name string, "
        "header string, purpose string"
    ),
    "teammembers": (
        "teamid string, userid string, deleteat bigint, schemeuser boolean, "
        "schemeadmin boolean, schemeguest boolean"
    ),
    "channelmemberhistory": "channelid string, userid string, jointime bigint, leavetime bigint",
    "threadmemberships": "postid string, userid string",
    "postspriority": "postid string, channelid string, priority string",
    "postacknowledgements": "postid string, userid string, acknowledgedat bigint",
    "drafts": "userid string, channelid string, rootid string, message string, deleteat bigint",
    "preferences": "userid string, category string, name string, value string",
    "sidebarcategories": (
        "id string, userid string, teamid string, type string, displayname string, sorting string"
    ),
    "sidebarchannels": "channelid string, userid string, categoryid string, sortorder bigint",
    "usergroups": "id string, name string, deleteat bigint",
    "groupmembers": "groupid string, userid string, deleteat bigint",
    "commands": "id string, teamid string, trigger string, deleteat bigint",
    "outgoingwebhooks": "id string, teamid string, deleteat bigint",
    "incomingwebhooks": "id string, teamid string, deleteat bigint",
    "audits": "id string, createat bigint, userid string, action string",
    "jobs": "id string, type string, createat bigint, status string",
    "linkmetadata": "hash bigint, url string, timestamp bigint, type string",
}

# The tables of a chat snapshot as exported for these jobs.
CHAT_TABLES: tuple[str, ...] = (
    "teams",
    "users",
    "userstatus",
    "sessions",
    "channels",
    "channelmembers",
    "posts",
    "reactions",
    "threads",
    "fileinfo",
    "emoji",
)


def schema_of(table: str) -> StructType:
    """The fixed StructType of ``table``."""
    return StructType.fromDDL(TABLE_DDL[table])


def columns_of(table: str) -> list[str]:
    """Column names of ``table`` in schema order."""
    return schema_of(table).fieldNames()
