-- Dangling and NULL references per edge.
WITH e(child, col, parent) AS (VALUES
  ('posts', 'userid', 'users'), ('posts', 'channelid', 'channels'), ('posts', 'rootid', 'posts'),
  ('channels', 'teamid', 'teams'), ('channels', 'creatorid', 'users'), ('channelmembers', 'channelid', 'channels'),
  ('channelmembers', 'userid', 'users'), ('reactions', 'postid', 'posts'), ('reactions', 'userid', 'users'),
  ('threads', 'postid', 'posts'), ('userstatus', 'userid', 'users'), ('sessions', 'userid', 'users'),
  ('fileinfo', 'postid', 'posts'), ('emoji', 'creatorid', 'users')),
v AS (
  SELECT 'posts' AS child, 'userid' AS col, userid AS value FROM posts UNION ALL
  SELECT 'posts', 'channelid', channelid FROM posts UNION ALL
  SELECT 'posts', 'rootid', rootid FROM posts UNION ALL
  SELECT 'channels', 'teamid', teamid FROM channels UNION ALL
  SELECT 'channels', 'creatorid', creatorid FROM channels UNION ALL
  SELECT 'channelmembers', 'channelid', channelid FROM channelmembers UNION ALL
  SELECT 'channelmembers', 'userid', userid FROM channelmembers UNION ALL
  SELECT 'reactions', 'postid', postid FROM reactions UNION ALL
  SELECT 'reactions', 'userid', userid FROM reactions UNION ALL
  SELECT 'threads', 'postid', postid FROM threads UNION ALL
  SELECT 'userstatus', 'userid', userid FROM userstatus UNION ALL
  SELECT 'sessions', 'userid', userid FROM sessions UNION ALL
  SELECT 'fileinfo', 'postid', postid FROM fileinfo UNION ALL
  SELECT 'emoji', 'creatorid', creatorid FROM emoji),
ids AS (
  SELECT 'users' AS parent, id FROM users UNION ALL SELECT 'channels', id FROM channels UNION ALL
  SELECT 'posts', id FROM posts UNION ALL SELECT 'teams', id FROM teams)
SELECT e.child, e.col AS "column", e.parent,
  CAST(count(*) FILTER (WHERE v.value IS NOT NULL AND v.value <> '' AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.parent = e.parent AND ids.id = v.value)) AS BIGINT) AS dangling,
  CAST(count(*) FILTER (WHERE v.value IS NULL) AS BIGINT) AS nulls
FROM e JOIN v ON v.child = e.child AND v.col = e.col
GROUP BY e.child, e.col, e.parent
