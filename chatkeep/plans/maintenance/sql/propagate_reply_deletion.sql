-- Undeleted replies of tombstoned roots.
SELECT c.id, c.userid, c.channelid, c.rootid, c.originalid, c.type, c.message, c.props, c.fileids, c.ispinned, c.createat, c.updateat,
       r.deleteat, c.editat, c.hashtags
FROM posts c JOIN posts r ON r.id = c.rootid
WHERE (c.deleteat = 0 OR c.deleteat IS NULL) AND r.deleteat <> 0
