-- First failing rule of every goal_add post.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'goal_add'),
v AS (SELECT p.*, CASE WHEN payload.goal_amount IS NULL OR payload.goal_amount <= 0 THEN 'bad_goal_amount'
                       WHEN NOT coalesce(regexp_matches(payload.description, '[^\s\p{Z}\x{0B}\x{85}]'), false) THEN 'blank_description' END AS reject_reason FROM p)
SELECT seq, username, reject_reason FROM v
