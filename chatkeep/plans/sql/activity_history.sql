-- People who had posted by 00:00 of each day, per kind of channel and trailing window.
WITH days AS (
  SELECT CAST(d AS DATE) AS day, d AS t
  FROM generate_series(CAST(epoch_ms(CAST($opened AS BIGINT)) AS TIMESTAMP), CAST(epoch_ms(CAST($as_of AS BIGINT)) AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
written AS (
  SELECT DISTINCT p.userid, CAST(epoch_ms(p.createat) AS TIMESTAMP) AS c, ch.type AS kind
  FROM posts p LEFT JOIN channels ch ON ch.id = p.channelid),
counted AS (
  SELECT m.metric, w.userid, w.c FROM written w, (VALUES ('posted'), ('posted in pubchan'), ('posted in privchan'), ('posted private')) m(metric)
  WHERE m.metric = 'posted' OR m.metric = CASE kind WHEN 'O' THEN 'posted in pubchan' WHEN 'P' THEN 'posted in privchan' ELSE CASE WHEN kind IS NOT NULL THEN 'posted private' END END),
firsts AS (
  SELECT metric, userid, min(c) AS c FROM counted WHERE c > CAST(epoch_ms(CAST($opened AS BIGINT)) AS TIMESTAMP) GROUP BY ALL),
recent AS (
  SELECT d.day, c.metric,
    count(DISTINCT userid) FILTER (c > t - INTERVAL 1 DAY) AS cnt_day,
    count(DISTINCT userid) FILTER (c > t - INTERVAL 7 DAY) AS cnt_week,
    count(DISTINCT userid) AS cnt_month
  FROM days d JOIN counted c ON c.c <= d.t AND c.c > d.t - INTERVAL 1 MONTH GROUP BY ALL),
since AS (SELECT d.day, f.metric, count(*) AS cnt_cutoff FROM days d JOIN firsts f ON f.c <= d.t GROUP BY ALL)
SELECT d.day, m.metric, coalesce(cnt_day, 0) AS cnt_day, coalesce(cnt_week, 0) AS cnt_week, coalesce(cnt_month, 0) AS cnt_month, coalesce(cnt_cutoff, 0) AS cnt_cutoff
FROM days d CROSS JOIN (VALUES ('posted'), ('posted in pubchan'), ('posted in privchan'), ('posted private')) m(metric)
LEFT JOIN recent r ON r.day = d.day AND r.metric = m.metric
LEFT JOIN since s ON s.day = d.day AND s.metric = m.metric
