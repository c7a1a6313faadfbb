-- File records no post lists.
WITH listed AS (
  SELECT unnest(list_filter(string_split(translate(coalesce(fileids, ''), '[]" ', ''), ','), lambda x: x <> '')) AS fid FROM posts)
SELECT * FROM fileinfo WHERE id NOT IN (SELECT fid FROM listed)
