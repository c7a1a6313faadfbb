-- Threads whose root is gone or with a stored reply count of zero.
SELECT * FROM threads WHERE postid NOT IN (SELECT id FROM posts) OR replycount = 0
