-- Directories left without surviving files.
WITH ref AS (
  SELECT path FROM fileinfo WHERE path IS NOT NULL AND path <> '' UNION
  SELECT thumbnailpath FROM fileinfo WHERE thumbnailpath IS NOT NULL AND thumbnailpath <> '' UNION
  SELECT previewpath FROM fileinfo WHERE previewpath IS NOT NULL AND previewpath <> '' UNION
  SELECT 'teams/' || id || '/teamIcon.png' FROM teams WHERE lastteamiconupdate IS DISTINCT FROM 0 UNION
  SELECT 'users/' || id || '/profile.png' FROM users UNION
  SELECT 'emoji/' || id || '/image' FROM emoji UNION
  SELECT 'emoji/' || id || '/image_deleted' FROM emoji),
inv AS (SELECT regexp_replace(regexp_replace(path, '^\./', ''), '/+$', '') AS path, is_dir FROM storagefiles),
orphans AS (
  SELECT DISTINCT path FROM inv
  WHERE NOT is_dir AND path NOT IN (SELECT path FROM ref) AND NOT starts_with(path, 'brand/') AND NOT starts_with(path, 'plugins/')),
anc AS (
  SELECT path, string_split(path, '/') AS parts FROM inv),
dirs AS (
  SELECT DISTINCT array_to_string(parts[1:i], '/') AS path FROM anc, generate_series(1, len(parts) - 1) g(i)
  UNION SELECT path FROM inv WHERE is_dir),
surviving AS (SELECT DISTINCT path FROM inv WHERE NOT is_dir AND path NOT IN (SELECT path FROM orphans)),
occupied AS (
  SELECT DISTINCT array_to_string(string_split(path, '/')[1:i], '/') AS path
  FROM surviving, generate_series(1, len(string_split(path, '/')) - 1) g(i)),
empty AS (
  SELECT path, CAST(len(string_split(path, '/')) AS INTEGER) AS depth FROM dirs
  WHERE path <> '' AND path NOT IN (SELECT path FROM occupied))
SELECT path, depth FROM empty ORDER BY depth DESC, path
