-- First failing rule of every expense add submission.
WITH a AS (SELECT DISTINCT * FROM expense_entries WHERE action = 'add')
SELECT seq, owner, amount, date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM income i WHERE i.owner = a.owner) THEN 'no_income'
       WHEN amount IS NULL OR amount <= 0 OR description IS NULL OR description = '' THEN 'required'
       WHEN amount > 1000.00 THEN 'over_limit'
       WHEN date IS NULL OR date > CAST(timezone('UTC', submitted_at) AS DATE) THEN 'bad_date' END AS reject_reason
FROM a
