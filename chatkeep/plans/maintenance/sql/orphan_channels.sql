-- Channels whose team is gone.
SELECT * FROM channels WHERE teamid <> '' AND teamid NOT IN (SELECT id FROM teams)
