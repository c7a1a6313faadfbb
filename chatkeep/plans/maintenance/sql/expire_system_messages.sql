-- System messages expired at any age, add-to-channel ones only when made by the bot.
WITH bot AS (
  SELECT p.id, arg_max(j.type, j.id) AS ty, arg_max(j.value, j.id) AS v
  FROM posts p, json_each(CASE WHEN json_valid(p.props) AND json_type(p.props) = 'OBJECT' THEN p.props END) j
  WHERE j.key = 'userId' GROUP BY p.id)
SELECT p.id, p.userid, p.channelid, p.rootid, p.originalid, p.type, p.message, p.props, p.fileids, p.ispinned, p.createat, ${as_of_sec} AS updateat, ${as_of_sec} AS deleteat, p.editat, p.hashtags
FROM posts p LEFT JOIN bot b ON b.id = p.id
WHERE (p.deleteat = 0 OR p.deleteat IS NULL)
  AND (p.type IN ('system_join_team', 'system_leave_team', 'system_add_to_team', 'system_remove_from_team',
                  'system_join_channel', 'system_leave_channel', 'system_purpose_change', 'system_header_change',
                  'system_guest_join_channel')
       OR (p.type IN ('system_add_to_channel', 'system_add_guest_to_chan') AND b.ty = 'VARCHAR' AND b.v = '"${bot_user}"'))
