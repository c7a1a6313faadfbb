-- All-time counted posts and characters per author.
WITH hook AS (
  SELECT p.id, arg_max(j.type, j.id) AS ty, arg_max(j.value, j.id) AS v
  FROM posts p, json_each(CASE WHEN json_valid(p.props) AND json_type(p.props) = 'OBJECT' THEN p.props END) j
  WHERE j.key = 'from_webhook'
  GROUP BY p.id),
counted AS (
  SELECT p.*, u.username FROM posts p JOIN users u ON u.id = p.userid LEFT JOIN hook h ON h.id = p.id
  WHERE p.deleteat = 0 AND json_valid(p.props) AND NOT coalesce(h.ty = 'VARCHAR' AND h.v = '"true"', false)),
totals AS (
  SELECT userid AS id, username, CAST(count(*) AS BIGINT) AS posts, CAST(sum(length(message)) AS BIGINT) AS chars
  FROM counted GROUP BY userid, username),
prior AS (
  SELECT userid AS id, username, CAST(count(*) AS BIGINT) AS posts, CAST(sum(length(message)) AS BIGINT) AS chars
  FROM counted WHERE createat < ${ago_week} GROUP BY userid, username),
prior_ranked AS (
  SELECT id, username, posts, chars,
         CASE WHEN id IN (${banned}) THEN NULL
              ELSE CAST(row_number() OVER (PARTITION BY id IN (${banned}) ORDER BY posts DESC, id) AS BIGINT) END AS prev_rank
  FROM prior),
week AS (
  SELECT userid AS id, username, CAST(count(*) AS BIGINT) AS posts, CAST(sum(length(message)) AS BIGINT) AS chars
  FROM counted WHERE createat > ${ago_week} AND userid NOT IN (${banned}) GROUP BY userid, username),
club AS (
  SELECT id, username, posts, chars, CAST(row_number() OVER (ORDER BY posts DESC, id) AS BIGINT) AS rank
  FROM totals WHERE posts >= ${club_min} AND id NOT IN (${banned}) AND id NOT IN (${ignored}))
SELECT * FROM totals
