-- Tombstoned reactions.
SELECT * FROM reactions WHERE deleteat <> 0
