-- Live and deleted image paths of every emoji.
SELECT DISTINCT path FROM (
  SELECT 'emoji/' || id || '/image' AS path FROM emoji UNION ALL SELECT 'emoji/' || id || '/image_deleted' FROM emoji) e
