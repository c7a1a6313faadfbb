-- Channels claiming a later post than exists.
WITH s AS (
  SELECT channelid, max(createat) AS lp, max(createat) FILTER (WHERE rootid = '' OR rootid IS NULL) AS lpr FROM posts GROUP BY channelid)
SELECT c.id, c.teamid, c.type, c.name, c.displayname, c.header, c.purpose, c.creatorid, c.createat, c.updateat, c.deleteat,
       CAST(coalesce(s.lp, 0) AS BIGINT) AS lastpostat, CAST(coalesce(s.lpr, 0) AS BIGINT) AS lastrootpostat, c.totalmsgcount, c.totalmsgcountroot
FROM channels c LEFT JOIN s ON s.channelid = c.id
WHERE c.lastpostat > coalesce(s.lp, 0) OR c.lastrootpostat > coalesce(s.lpr, 0)
