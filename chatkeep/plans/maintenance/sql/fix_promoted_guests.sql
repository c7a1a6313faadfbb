-- Guest memberships of users who are no longer plain guests.
SELECT m.channelid, m.userid, m.roles, m.msgcount, m.msgcountroot, m.mentioncount, m.lastviewedat,
       true AS schemeuser, m.schemeadmin, false AS schemeguest
FROM channelmembers m
WHERE m.schemeguest = true AND m.userid IN (SELECT id FROM users WHERE roles <> 'system_guest')
  AND (m.schemeuser IS DISTINCT FROM true OR m.schemeguest IS DISTINCT FROM false)
