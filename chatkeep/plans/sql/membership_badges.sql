-- Members of the rule's channel, minus members of its exclusion channel and listed users.
SELECT DISTINCT '${rule_badge}' AS badge, m.userid
FROM channelmembers m
WHERE m.channelid = '${rule_include}'
  AND m.userid NOT IN (SELECT userid FROM channelmembers WHERE channelid = '${rule_exclude}' AND userid IS NOT NULL)
  AND m.userid NOT IN (${rule_users})
