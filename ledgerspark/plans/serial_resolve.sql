-- Goal id behind every goal_saved post's serial.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'goal_saved'),
g AS (SELECT id, owner, goal_amount, row_number() OVER (PARTITION BY owner ORDER BY id) AS sr FROM goals WHERE owner IS NOT NULL),
r AS (SELECT p.*, g.id AS goal_id, g.goal_amount AS goal FROM p LEFT JOIN g ON g.owner = p.username AND g.sr = p.goal_serial)
SELECT seq, username, goal_serial, goal_id FROM r
