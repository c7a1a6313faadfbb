-- Files, orphans and lost attachments per top folder of the file store.
WITH attachments AS (
  SELECT path FROM fileinfo WHERE path <> '' UNION
  SELECT thumbnailpath FROM fileinfo WHERE thumbnailpath <> '' UNION
  SELECT previewpath FROM fileinfo WHERE previewpath <> ''),
ref AS (
  SELECT path FROM attachments UNION
  SELECT 'teams/' || id || '/teamIcon.png' FROM teams WHERE lastteamiconupdate IS DISTINCT FROM 0 UNION
  SELECT 'users/' || id || '/profile.png' FROM users UNION
  SELECT 'emoji/' || id || '/image' FROM emoji UNION
  SELECT 'emoji/' || id || '/image_deleted' FROM emoji),
stored AS (
  SELECT regexp_replace(regexp_replace(path, '^\./', ''), '/+$', '') AS path, max(size) AS size FROM storagefiles WHERE NOT is_dir GROUP BY 1),
seen AS (
  SELECT path, size, false AS missing,
    path NOT IN (SELECT path FROM ref) AND NOT starts_with(path, 'brand/') AND NOT starts_with(path, 'plugins/') AS orphan
  FROM stored
  UNION ALL SELECT path, 0, true, false FROM attachments WHERE path NOT IN (SELECT path FROM stored))
SELECT CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS folder,
  count(*) FILTER (NOT missing) AS files, coalesce(sum(size), 0) AS bytes,
  count(*) FILTER (orphan) AS orphan_files, coalesce(sum(size) FILTER (orphan), 0) AS orphan_bytes,
  count(*) FILTER (missing) AS missing_files
FROM seen GROUP BY 1
