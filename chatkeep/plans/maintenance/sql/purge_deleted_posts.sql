-- Posts tombstoned more than 14 days ago.
SELECT * FROM posts WHERE deleteat <> 0 AND deleteat < ${ago_14d}
