-- Attachment, thumbnail and preview paths of fileinfo.
SELECT DISTINCT path FROM (
  SELECT path FROM fileinfo UNION ALL SELECT thumbnailpath FROM fileinfo UNION ALL SELECT previewpath FROM fileinfo) a
WHERE path IS NOT NULL AND path <> ''
