-- Threads of tombstoned roots get the root's deletion time.
SELECT t.postid, t.channelid, t.replycount, t.lastreplyat, t.participants, p.deleteat AS threaddeleteat
FROM threads t JOIN posts p ON p.id = t.postid
WHERE (t.threaddeleteat = 0 OR t.threaddeleteat IS NULL) AND p.deleteat <> 0
