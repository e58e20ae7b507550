-- Income and expense rows of 2024, marked by type.
SELECT 'Income' AS type, id, owner, date, amount, source AS category, description FROM income
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
UNION ALL
SELECT 'Expense', id, owner, date, amount, category, description FROM expenses
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
