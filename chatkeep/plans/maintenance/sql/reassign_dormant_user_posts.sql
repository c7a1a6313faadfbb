-- Posts of dormant accounts handed to the archive account.
WITH la AS (
  SELECT u.id, GREATEST(s.lastactivityat, x.m, u.updateat) AS t
  FROM users u
  LEFT JOIN (SELECT userid, max(lastactivityat) AS lastactivityat FROM userstatus GROUP BY userid) s ON s.userid = u.id
  LEFT JOIN (SELECT userid, max(lastactivityat) AS m FROM sessions GROUP BY userid) x ON x.userid = u.id)
SELECT p.id, '${sentinel}' AS userid, p.channelid, p.rootid, p.originalid, p.type, p.message, p.props, p.fileids, p.ispinned, p.createat, p.updateat, p.deleteat, p.editat, p.hashtags FROM posts p
WHERE p.userid IN (SELECT id FROM la WHERE t - t % 1000 < ${ago_48m})
  AND p.userid IS DISTINCT FROM '${sentinel}'
