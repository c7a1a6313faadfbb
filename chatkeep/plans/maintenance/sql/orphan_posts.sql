-- Posts whose channel or author is gone.
SELECT * FROM posts WHERE channelid NOT IN (SELECT id FROM channels) OR userid NOT IN (SELECT id FROM users)
