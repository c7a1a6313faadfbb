-- Accounts idle for 48 months.
WITH la AS (
  SELECT u.id, GREATEST(s.lastactivityat, x.m, u.updateat) AS t
  FROM users u
  LEFT JOIN (SELECT userid, max(lastactivityat) AS lastactivityat FROM userstatus GROUP BY userid) s ON s.userid = u.id
  LEFT JOIN (SELECT userid, max(lastactivityat) AS m FROM sessions GROUP BY userid) x ON x.userid = u.id)
SELECT u.* FROM users u JOIN la ON la.id = u.id WHERE la.t - la.t % 1000 < ${ago_48m}
