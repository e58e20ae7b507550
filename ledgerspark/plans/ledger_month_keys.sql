-- Month name and YYYY-MM of every ledger row.
SELECT 'income' AS kind, id, date, monthname(date) AS month_name, strftime(date, '%Y-%m') AS period FROM income
UNION ALL
SELECT 'expense', id, date, monthname(date), strftime(date, '%Y-%m') FROM expenses
