-- Stale non-public channels with fewer than two member rows.
SELECT c.* FROM channels c LEFT JOIN (SELECT channelid, count(*) AS n FROM channelmembers GROUP BY channelid) m ON m.channelid = c.id
WHERE (c.type IS NULL OR c.type <> 'O') AND c.lastpostat < ${ago_12m} AND c.updateat < ${ago_12m} AND coalesce(m.n, 0) < 2
