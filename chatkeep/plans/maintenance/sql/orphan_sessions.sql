-- Sessions of vanished users.
SELECT * FROM sessions WHERE userid NOT IN (SELECT id FROM users)
