-- Expenses after the last valid edit per id.
WITH e AS (SELECT DISTINCT * FROM expense_entries WHERE action = 'edit'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY seq DESC) AS rn
                     FROM e WHERE amount IS NOT NULL AND amount >= 0 AND target_id IS NOT NULL) WHERE rn = 1)
SELECT x.id, x.owner,
       CASE WHEN k.target_id IS NULL THEN x.amount ELSE k.amount END AS amount,
       CASE WHEN k.target_id IS NULL THEN x.date ELSE k.date END AS date,
       CASE WHEN k.target_id IS NULL THEN x.category ELSE k.category END AS category,
       CASE WHEN k.target_id IS NULL THEN x.description ELSE k.description END AS description
FROM expenses x LEFT JOIN k ON k.target_id = x.id
