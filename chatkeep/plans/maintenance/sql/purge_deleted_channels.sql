-- Archived channels.
SELECT * FROM channels WHERE deleteat <> 0
