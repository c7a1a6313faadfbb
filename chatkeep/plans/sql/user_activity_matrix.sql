-- The five activity rows: online users and four kinds of posting authors.
WITH la AS (
  SELECT GREATEST(s.lastactivityat, x.m, u.updateat) AS t
  FROM users u
  LEFT JOIN (SELECT userid, max(lastactivityat) AS lastactivityat FROM userstatus GROUP BY userid) s ON s.userid = u.id
  LEFT JOIN (SELECT userid, max(lastactivityat) AS m FROM sessions GROUP BY userid) x ON x.userid = u.id),
pa AS (SELECT userid, max(createat) AS t FROM posts GROUP BY userid),
pc AS (SELECT p.userid, c.type, p.createat FROM posts p JOIN channels c ON c.id = p.channelid),
pub AS (SELECT userid, max(createat) AS t FROM pc WHERE type = 'O' GROUP BY userid),
prv AS (SELECT userid, max(createat) AS t FROM pc WHERE type = 'P' GROUP BY userid),
dir AS (SELECT userid, max(createat) AS t FROM pc WHERE type NOT IN ('O', 'P') GROUP BY userid),
rows AS (
  SELECT 'online' AS metric, t FROM la UNION ALL
  SELECT 'posted', t FROM pa UNION ALL
  SELECT 'posted in pubchan', t FROM pub UNION ALL
  SELECT 'posted in privchan', t FROM prv UNION ALL
  SELECT 'posted private', t FROM dir),
metrics AS (SELECT * FROM (VALUES ('online'), ('posted'), ('posted in pubchan'), ('posted in privchan'), ('posted private')) v(metric))
SELECT m.metric,
       CAST(count(r.t) FILTER (WHERE r.t > ${ago_day}) AS BIGINT) AS cnt_day,
       CAST(count(r.t) FILTER (WHERE r.t > ${ago_week}) AS BIGINT) AS cnt_week,
       CAST(count(r.t) FILTER (WHERE r.t > ${ago_month}) AS BIGINT) AS cnt_month,
       CAST(count(r.t) FILTER (WHERE r.t > ${cutoff}) AS BIGINT) AS cnt_cutoff
FROM metrics m LEFT JOIN rows r ON r.metric = m.metric
GROUP BY m.metric
