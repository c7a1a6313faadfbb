-- Distinct authors and live posts per trailing period.
SELECT period, CAST(count(DISTINCT p.userid) AS BIGINT) AS users, CAST(count(p.id) AS BIGINT) AS posts
FROM (VALUES ('24 hours', ${ago_day}), ('7 days', ${ago_week}), ('since cutoff', ${cutoff})) w(period, start)
LEFT JOIN posts p ON p.deleteat = 0 AND p.createat > w.start
GROUP BY period
