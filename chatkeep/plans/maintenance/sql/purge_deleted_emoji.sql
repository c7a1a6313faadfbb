-- Tombstoned emoji.
SELECT * FROM emoji WHERE deleteat <> 0
