-- Per users row: greatest non-NULL of presence, latest session and account update.
SELECT u.id AS userid,
       CAST(GREATEST(s.lastactivityat, x.m, u.updateat) AS BIGINT) AS lastactivity
FROM users u
LEFT JOIN (SELECT userid, max(lastactivityat) AS lastactivityat FROM userstatus GROUP BY userid) s ON s.userid = u.id
LEFT JOIN (SELECT userid, max(lastactivityat) AS m FROM sessions GROUP BY userid) x ON x.userid = u.id
