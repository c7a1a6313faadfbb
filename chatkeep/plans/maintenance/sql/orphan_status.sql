-- Presence rows of vanished users.
SELECT * FROM userstatus WHERE userid NOT IN (SELECT id FROM users)
