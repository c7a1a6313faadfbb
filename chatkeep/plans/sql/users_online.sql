-- Users whose last activity is after each window start.
WITH a AS (
  SELECT GREATEST(s.lastactivityat, x.m, u.updateat) AS la
  FROM users u
  LEFT JOIN (SELECT userid, max(lastactivityat) AS lastactivityat FROM userstatus GROUP BY userid) s ON s.userid = u.id
  LEFT JOIN (SELECT userid, max(lastactivityat) AS m FROM sessions GROUP BY userid) x ON x.userid = u.id)
SELECT CAST(count(*) FILTER (WHERE la > ${ago_day}) AS BIGINT) AS cnt_day,
       CAST(count(*) FILTER (WHERE la > ${ago_week}) AS BIGINT) AS cnt_week,
       CAST(count(*) FILTER (WHERE la > ${ago_month}) AS BIGINT) AS cnt_month,
       CAST(count(*) FILTER (WHERE la > ${cutoff}) AS BIGINT) AS cnt_cutoff
FROM a
