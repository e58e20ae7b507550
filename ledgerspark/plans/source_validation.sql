-- Blank-name check of every source_add post.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'source_add'),
v AS (SELECT p.*, CASE WHEN NOT coalesce(regexp_matches(payload.name, '[^\s\p{Z}\x{0B}\x{85}]'), false) THEN 'blank_name' END AS reject_reason FROM p)
SELECT seq, username, payload.name AS name, reject_reason FROM v
