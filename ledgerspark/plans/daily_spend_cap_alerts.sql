-- Owner and expense date whose accepted add submissions sum above 1000.00.
WITH a AS (SELECT DISTINCT * FROM expense_entries WHERE action = 'add'),
ok AS (SELECT * FROM a
       WHERE EXISTS (SELECT 1 FROM income i WHERE i.owner = a.owner)
         AND amount IS NOT NULL AND amount > 0 AND amount <= 1000.00
         AND description IS NOT NULL AND description <> ''
         AND date IS NOT NULL AND date <= CAST(timezone('UTC', submitted_at) AS DATE))
SELECT owner, date, CAST(sum(amount) AS DECIMAL(38,2)) AS total, count(*) AS entries,
       CAST(1000.00 AS DECIMAL(18,2)) AS cap
FROM ok GROUP BY owner, date HAVING sum(amount) > 1000.00
