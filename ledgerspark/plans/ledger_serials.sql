-- Serial numbers per holder and ledger, in id order.
WITH r AS (SELECT 'expenses' AS ledger, id, owner FROM expenses
           UNION ALL SELECT 'income', id, owner FROM income
           UNION ALL SELECT 'goals', id, owner FROM goals)
SELECT ledger, id, owner, row_number() OVER (PARTITION BY ledger, owner ORDER BY id) AS sr_no
FROM r WHERE owner IS NOT NULL
