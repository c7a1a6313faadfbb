-- Profile image paths of all users.
SELECT DISTINCT 'users/' || id || '/profile.png' AS path FROM users
