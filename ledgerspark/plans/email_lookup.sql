-- Name and email of every posting username; missing email reads ''.
WITH u AS (SELECT DISTINCT username FROM form_posts WHERE username IS NOT NULL)
SELECT u.username, s.username IS NOT NULL AS found, s.name,
       CASE WHEN s.username IS NULL THEN '' ELSE s.email END AS email
FROM u LEFT JOIN users s ON s.username = u.username
