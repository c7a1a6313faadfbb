-- Posts whose props object has the key, with the key removed.
WITH k AS (
  SELECT DISTINCT p.id
  FROM posts p, json_each(CASE WHEN json_valid(p.props) AND json_type(p.props) = 'OBJECT' THEN p.props END) j
  WHERE j.key = 'disable_group_highlight')
SELECT p.id, p.userid, p.channelid, p.rootid, p.originalid, p.type, p.message,
       CAST(json_merge_patch(p.props, '{"disable_group_highlight":null}') AS VARCHAR) AS props,
       p.fileids, p.ispinned, p.createat, p.updateat, p.deleteat, p.editat, p.hashtags
FROM posts p JOIN k ON k.id = p.id
