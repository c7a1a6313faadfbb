-- Authors whose latest qualifying post is after each window start.
WITH a AS (SELECT userid, max(createat) AS last FROM posts  GROUP BY userid)
SELECT CAST(count(*) FILTER (WHERE last > ${ago_day}) AS BIGINT) AS cnt_day,
       CAST(count(*) FILTER (WHERE last > ${ago_week}) AS BIGINT) AS cnt_week,
       CAST(count(*) FILTER (WHERE last > ${ago_month}) AS BIGINT) AS cnt_month,
       CAST(count(*) FILTER (WHERE last > ${cutoff}) AS BIGINT) AS cnt_cutoff
FROM a
