-- Income after the last edit post per id.
WITH e AS (SELECT DISTINCT * FROM form_posts WHERE form = 'income_edit'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY income_id ORDER BY seq DESC) AS rn
                     FROM e WHERE income_id IS NOT NULL) WHERE rn = 1)
SELECT x.id, x.owner,
       CASE WHEN k.income_id IS NULL THEN x.amount ELSE k.payload.amount END AS amount,
       CASE WHEN k.income_id IS NULL THEN x.source ELSE k.payload.source END AS source,
       CASE WHEN k.income_id IS NULL THEN x.date ELSE k.payload.date END AS date,
       CASE WHEN k.income_id IS NULL THEN x.description ELSE k.payload.description END AS description
FROM income x LEFT JOIN k ON k.income_id = x.id
