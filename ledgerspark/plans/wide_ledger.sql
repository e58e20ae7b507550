-- Both ledgers stacked wide.
SELECT 'income' AS kind, id, owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense,
       source, CAST(NULL AS VARCHAR) AS category, description FROM income
UNION ALL
SELECT 'expense', id, owner, date, NULL, amount, NULL, category, description FROM expenses
