-- Memberships whose channel or user is gone.
SELECT * FROM channelmembers WHERE channelid NOT IN (SELECT id FROM channels) OR userid NOT IN (SELECT id FROM users)
