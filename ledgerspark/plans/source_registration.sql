-- Accepted source_add posts with new ids.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'source_add'),
v AS (SELECT p.*, CASE WHEN NOT coalesce(regexp_matches(payload.name, '[^\s\p{Z}\x{0B}\x{85}]'), false) THEN 'blank_name' END AS reject_reason FROM p)
SELECT seq, (SELECT coalesce(max(id), 0) FROM sources) + seq AS id, username AS owner, payload.name AS name
FROM v WHERE reject_reason IS NULL
