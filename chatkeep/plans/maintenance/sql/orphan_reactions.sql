-- Reactions whose post or user is gone.
SELECT * FROM reactions WHERE postid NOT IN (SELECT id FROM posts) OR userid NOT IN (SELECT id FROM users)
