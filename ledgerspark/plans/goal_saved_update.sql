-- Goals after the last valid saved-amount post per goal.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'goal_saved'),
g AS (SELECT id, owner, goal_amount, row_number() OVER (PARTITION BY owner ORDER BY id) AS sr FROM goals WHERE owner IS NOT NULL),
r AS (SELECT p.*, g.id AS goal_id, g.goal_amount AS goal FROM p LEFT JOIN g ON g.owner = p.username AND g.sr = p.goal_serial),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY goal_id ORDER BY seq DESC) AS rn FROM r
                     WHERE goal_id IS NOT NULL AND payload.saved_amount IS NOT NULL
                       AND payload.saved_amount >= 0 AND payload.saved_amount <= goal) WHERE rn = 1)
SELECT x.id, x.owner, x.goal_amount,
       CASE WHEN k.goal_id IS NULL THEN x.saved_amount ELSE k.payload.saved_amount END AS saved_amount, x.description
FROM goals x LEFT JOIN k ON k.goal_id = x.id
