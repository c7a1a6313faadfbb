-- Top recent public posts by reaction rows; rows without a team drop after the limit.
WITH top AS (
  SELECT r.postid, c.teamid, c.name AS channel, count(*) AS cnt
  FROM reactions r JOIN posts p ON p.id = r.postid JOIN channels c ON c.id = p.channelid
  WHERE c.type = 'O' AND p.createat > ${ago_6m}
  GROUP BY r.postid, c.teamid, c.name
  ORDER BY cnt DESC, r.postid
  LIMIT ${top_k})
SELECT '${base_url}/' || t.name || '/pl/' || top.postid AS url, t.name || '::' || top.channel AS channelname,
       CAST(top.cnt AS BIGINT) AS cnt, top.postid
FROM top LEFT JOIN teams t ON t.id = top.teamid
WHERE t.name IS NOT NULL
