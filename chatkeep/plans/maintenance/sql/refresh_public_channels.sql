-- The public-channel directory.
SELECT id, deleteat, teamid, displayname, name, header, purpose FROM channels WHERE type = 'O'
