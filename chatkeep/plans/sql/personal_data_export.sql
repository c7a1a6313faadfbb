-- Number of rows that each table holds about each account.
WITH owned AS (
  SELECT id AS userid, 'users' AS "table" FROM users
  UNION ALL SELECT userid, 'userstatus' FROM userstatus
  UNION ALL SELECT userid, 'sessions' FROM sessions
  UNION ALL SELECT creatorid, 'channels' FROM channels
  UNION ALL SELECT userid, 'channelmembers' FROM channelmembers
  UNION ALL SELECT userid, 'posts' FROM posts
  UNION ALL SELECT userid, 'reactions' FROM reactions
  UNION ALL SELECT creatorid, 'fileinfo' FROM fileinfo
  UNION ALL SELECT creatorid, 'emoji' FROM emoji
  UNION ALL SELECT userid, 'teammembers' FROM teammembers
  UNION ALL SELECT userid, 'sidebarcategories' FROM sidebarcategories
  UNION ALL SELECT userid, 'sidebarchannels' FROM sidebarchannels
  UNION ALL SELECT userid, 'preferences' FROM preferences)
SELECT userid, "table", count(*) AS rows FROM owned WHERE userid IN (SELECT id FROM users) GROUP BY ALL
