-- Replies whose root is gone.
SELECT * FROM posts WHERE rootid <> '' AND rootid NOT IN (SELECT id FROM posts)
