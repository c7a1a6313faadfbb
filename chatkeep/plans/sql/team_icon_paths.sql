-- Team icon paths of teams that claim an icon.
SELECT DISTINCT 'teams/' || id || '/teamIcon.png' AS path FROM teams WHERE lastteamiconupdate IS DISTINCT FROM 0
