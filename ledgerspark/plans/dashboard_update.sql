-- Balances after the accepted additions and the last edits, and their change.
WITH a AS (SELECT DISTINCT * FROM expense_entries WHERE action = 'add'),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY seq DESC) AS rn
                     FROM (SELECT DISTINCT * FROM expense_entries WHERE action = 'edit' AND amount >= 0 AND target_id IS NOT NULL)) WHERE rn = 1),
ie AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY income_id ORDER BY seq DESC) AS rn
                      FROM (SELECT DISTINCT * FROM form_posts WHERE form = 'income_edit' AND income_id IS NOT NULL)) WHERE rn = 1),
reg AS (SELECT owner, name, -9223372036854775808 AS since FROM sources WHERE owner IS NOT NULL AND name IS NOT NULL
        UNION ALL SELECT username, payload.name, seq FROM form_posts
        WHERE form = 'source_add' AND coalesce(regexp_matches(payload.name, '[^\s\p{Z}\x{0B}\x{85}]'), false)),
ia AS (SELECT DISTINCT seq, username, payload.amount AS amount FROM form_posts p
       WHERE form = 'income_add' AND payload.amount >= 0 AND payload.date <= CAST(timezone('UTC', submitted_at) AS DATE)
         AND EXISTS (SELECT 1 FROM reg WHERE reg.owner = p.username AND reg.name = p.payload.source AND reg.since < p.seq)),
moves AS (
  SELECT owner, amount AS stored_in, amount AS new_in, CAST(NULL AS DECIMAL(18,2)) AS stored_out, CAST(NULL AS DECIMAL(18,2)) AS new_out
  FROM income WHERE id NOT IN (SELECT income_id FROM ie)
  UNION ALL SELECT i.owner, i.amount, ie.payload.amount, NULL, NULL FROM income i JOIN ie ON ie.income_id = i.id
  UNION ALL SELECT username, NULL, amount, NULL, NULL FROM ia
  UNION ALL SELECT owner, NULL, NULL, amount, amount FROM expenses WHERE id NOT IN (SELECT target_id FROM e)
  UNION ALL SELECT x.owner, NULL, NULL, x.amount, e.amount FROM expenses x JOIN e ON e.target_id = x.id
  UNION ALL SELECT owner, NULL, NULL, NULL, amount FROM a
  WHERE amount > 0 AND amount <= 1000.00 AND description <> '' AND date <= CAST(timezone('UTC', submitted_at) AS DATE)
    AND owner IN (SELECT owner FROM income WHERE owner IS NOT NULL))
SELECT owner, CAST(coalesce(sum(new_in), 0) AS DECIMAL(38,2)) AS total_income, CAST(coalesce(sum(new_out), 0) AS DECIMAL(38,2)) AS total_expense,
       CAST(coalesce(sum(new_in), 0) - coalesce(sum(new_out), 0) AS DECIMAL(38,2)) AS remaining,
       CAST(coalesce(sum(new_in), 0) - coalesce(sum(new_out), 0) - coalesce(sum(stored_in), 0) + coalesce(sum(stored_out), 0)
            AS DECIMAL(38,2)) AS change
FROM moves WHERE owner IS NOT NULL GROUP BY owner
