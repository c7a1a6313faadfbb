-- Unpinned messages past the age of their expiry marker or property; the first rule names the row.
WITH pr AS (
  SELECT p.id, arg_max(j.type, j.id) AS ty, arg_max(j.value, j.id) AS v
  FROM posts p, json_each(CASE WHEN json_valid(p.props) AND json_type(p.props) = 'OBJECT' THEN p.props END) j
  WHERE j.key = 'somecleaner_autodelete' GROUP BY p.id),
r AS (
  SELECT p.*, CASE
    WHEN starts_with(message, '``BOT-AUTODELETE-DAY``') AND createat < ${ago_2d} THEN 'bot_marker_day'
    WHEN starts_with(message, '``BOT-AUTODELETE-WEEK``') AND createat < ${ago_week} THEN 'bot_marker_week'
    WHEN message LIKE '``AUTODELETE%``%' AND createat < ${ago_31d} THEN 'marker_month'
    WHEN starts_with(message, '``AUTODELETE-DAY``') AND createat < ${ago_2d} THEN 'marker_day'
    WHEN starts_with(message, '``AUTODELETE-WEEK``') AND createat < ${ago_week} THEN 'marker_week'
    WHEN pr.ty = 'VARCHAR' AND pr.v = '"day"' AND createat < ${ago_day} THEN 'prop_day'
    WHEN pr.ty = 'VARCHAR' AND pr.v = '"week"' AND createat < ${ago_week} THEN 'prop_week'
    WHEN pr.id IS NOT NULL AND createat < ${ago_31d} THEN 'prop_month' END AS rule
  FROM posts p LEFT JOIN pr ON pr.id = p.id
  WHERE (p.deleteat = 0 OR p.deleteat IS NULL) AND p.ispinned = false)
SELECT id, userid, channelid, rootid, originalid, type, message, props, fileids, ispinned, createat, ${as_of_sec} AS updateat, ${as_of_sec} AS deleteat, editat, hashtags, rule FROM r WHERE rule IS NOT NULL
