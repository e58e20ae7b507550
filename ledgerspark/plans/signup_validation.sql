-- First failing rule of every signup post.
WITH p AS (SELECT DISTINCT * FROM form_posts WHERE form = 'signup'),
q AS (SELECT *, (username IS NOT NULL AND username <> '' AND payload.name IS NOT NULL AND payload.name <> ''
                 AND payload.email IS NOT NULL AND payload.email <> '') AS ok FROM p),
v AS (SELECT q.*, CASE WHEN NOT ok THEN 'required'
         WHEN EXISTS (SELECT 1 FROM users u WHERE u.username = q.username)
           OR EXISTS (SELECT 1 FROM q q2 WHERE q2.ok AND q2.username = q.username AND q2.seq < q.seq)
         THEN 'username_taken' END AS reject_reason FROM q)
SELECT seq, username, reject_reason FROM v
