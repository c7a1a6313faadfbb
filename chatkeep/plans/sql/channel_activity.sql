-- Channel window counts of busy channels in teams with the suffix.
SELECT * FROM (
WITH w(name, start) AS (VALUES ('cutoff', ${cutoff}), ('month', ${ago_month}), ('week', ${ago_week}), ('day', ${ago_day})),
c AS (
  SELECT w.name, p.channelid, count(*) AS n, count(DISTINCT p.userid) AS u
  FROM posts p JOIN w ON p.createat > w.start
  WHERE p.deleteat = 0
  GROUP BY w.name, p.channelid)
SELECT a.channelid, t.name AS team, ch.name AS channel,
       CAST(a.n AS BIGINT) AS cutoff_posts, CAST(a.u AS BIGINT) AS cutoff_users,
       CAST(coalesce(b.n, 0) AS BIGINT) AS month_posts, CAST(coalesce(b.u, 0) AS BIGINT) AS month_users,
       CAST(coalesce(k.n, 0) AS BIGINT) AS week_posts, CAST(coalesce(k.u, 0) AS BIGINT) AS week_users,
       CAST(coalesce(d.n, 0) AS BIGINT) AS day_posts, CAST(coalesce(d.u, 0) AS BIGINT) AS day_users
FROM (SELECT * FROM c WHERE name = 'cutoff') a
LEFT JOIN (SELECT * FROM c WHERE name = 'month') b ON b.channelid = a.channelid
LEFT JOIN (SELECT * FROM c WHERE name = 'week') k ON k.channelid = a.channelid
LEFT JOIN (SELECT * FROM c WHERE name = 'day') d ON d.channelid = a.channelid
JOIN channels ch ON ch.id = a.channelid AND ch.type = 'O'
JOIN teams t ON t.id = ch.teamid
) r
WHERE cutoff_posts > ${min_posts} AND team LIKE '%' || '${team_suffix}'
