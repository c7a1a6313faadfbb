-- Users of each month of joining who wrote in that month and in each later one.
WITH t AS (SELECT CAST(epoch_ms(CAST($opened AS BIGINT)) AS TIMESTAMP) AS opened, date_trunc('month', CAST(epoch_ms(CAST($as_of AS BIGINT)) AS TIMESTAMP)) AS this_month),
joined AS (
  SELECT id, CAST(date_trunc('month', CAST(epoch_ms(createat) AS TIMESTAMP)) AS DATE) AS joined FROM users, t
  WHERE CAST(epoch_ms(createat) AS TIMESTAMP) >= opened AND CAST(epoch_ms(createat) AS TIMESTAMP) < this_month),
wrote AS (SELECT DISTINCT userid, CAST(date_trunc('month', CAST(epoch_ms(createat) AS TIMESTAMP)) AS DATE) AS month FROM posts),
frame AS (
  SELECT joined, members, CAST(m AS DATE) AS month
  FROM (SELECT joined, count(*) AS members FROM joined GROUP BY joined) c, t, generate_series(CAST(joined AS TIMESTAMP), this_month - INTERVAL 1 MONTH, INTERVAL 1 MONTH) g(m))
SELECT f.joined, CAST(date_diff('month', f.joined, f.month) AS INTEGER) AS month_no, f.members,
  (SELECT count(*) FROM joined j JOIN wrote w ON w.userid = j.id WHERE j.joined = f.joined AND w.month = f.month) AS active
FROM frame f
