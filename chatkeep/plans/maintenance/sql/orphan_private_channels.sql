-- Private channels without member rows.
SELECT * FROM channels WHERE type = 'P' AND id NOT IN (SELECT channelid FROM channelmembers)
