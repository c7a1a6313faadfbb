-- Public channels of the managed team not created by the managing bot.
SELECT * FROM channels WHERE teamid = '${managed_team}' AND type = 'O' AND creatorid NOT IN ('${bot_user}', '')
