-- Channels whose creator is gone get the archive account.
SELECT id, teamid, type, name, displayname, header, purpose, '${sentinel}' AS creatorid, createat, updateat, deleteat, lastpostat, lastrootpostat, totalmsgcount, totalmsgcountroot
FROM channels WHERE creatorid <> '' AND creatorid NOT IN (SELECT id FROM users) AND creatorid IS DISTINCT FROM '${sentinel}'
