-- Threads whose stored reply count or participants differ from their replies.
WITH s AS (
  SELECT rootid, count(*) AS cnt, to_json(list_sort(list_distinct(list(userid)))) AS part
  FROM posts WHERE rootid IS NOT NULL AND rootid <> '' GROUP BY rootid)
SELECT t.postid, t.channelid, CAST(s.cnt AS BIGINT) AS replycount, t.lastreplyat, CAST(s.part AS VARCHAR) AS participants, t.threaddeleteat
FROM threads t JOIN s ON s.rootid = t.postid
WHERE (t.replycount IS NOT NULL AND t.replycount <> s.cnt)
   OR (t.participants IS NOT NULL AND (NOT json_valid(t.participants) OR json_type(t.participants) <> 'ARRAY'
       OR CAST(json(t.participants) AS VARCHAR) <> CAST(s.part AS VARCHAR)))
