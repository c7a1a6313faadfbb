-- Member counters above their channel's totals, capped.
SELECT m.channelid, m.userid, m.roles,
       CASE WHEN m.msgcount > c.totalmsgcount THEN c.totalmsgcount ELSE m.msgcount END AS msgcount,
       CASE WHEN m.msgcountroot > c.totalmsgcountroot THEN c.totalmsgcountroot ELSE m.msgcountroot END AS msgcountroot,
       m.mentioncount,
       CASE WHEN m.lastviewedat > c.lastpostat THEN c.lastpostat ELSE m.lastviewedat END AS lastviewedat,
       m.schemeuser, m.schemeadmin, m.schemeguest
FROM channelmembers m JOIN channels c ON c.id = m.channelid
WHERE m.msgcount > c.totalmsgcount OR m.msgcountroot > c.totalmsgcountroot OR m.lastviewedat > c.lastpostat
