-- Channels whose stored message counts differ from their posts.
WITH s AS (
  SELECT channelid, count(*) AS cnt, count(*) FILTER (WHERE rootid = '' OR rootid IS NULL) AS cntr
  FROM posts WHERE type NOT LIKE 'system_%' AND originalid = '' GROUP BY channelid)
SELECT c.id, c.teamid, c.type, c.name, c.displayname, c.header, c.purpose, c.creatorid, c.createat, c.updateat, c.deleteat, c.lastpostat, c.lastrootpostat,
       CAST(coalesce(s.cnt, 0) AS BIGINT) AS totalmsgcount, CAST(coalesce(s.cntr, 0) AS BIGINT) AS totalmsgcountroot
FROM channels c LEFT JOIN s ON s.channelid = c.id
WHERE c.totalmsgcount IS DISTINCT FROM coalesce(s.cnt, 0) OR c.totalmsgcountroot IS DISTINCT FROM coalesce(s.cntr, 0)
