-- Accepted goal_add posts as new goals with nothing saved.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'goal_add'),
v AS (SELECT p.*, CASE WHEN payload.goal_amount IS NULL OR payload.goal_amount <= 0 THEN 'bad_goal_amount'
                       WHEN NOT coalesce(regexp_matches(payload.description, '[^\s\p{Z}\x{0B}\x{85}]'), false) THEN 'blank_description' END AS reject_reason FROM p)
SELECT seq, (SELECT coalesce(max(id), 0) FROM goals) + seq AS id, username AS owner,
       payload.goal_amount AS goal_amount, CAST(0 AS DECIMAL(18,2)) AS saved_amount, payload.description AS description
FROM v WHERE reject_reason IS NULL
