-- Unverified users untouched and silent for 31 days.
SELECT * FROM users WHERE emailverified = false AND updateat < ${ago_31d}
  AND id NOT IN (SELECT userid FROM posts WHERE createat > ${ago_31d})
