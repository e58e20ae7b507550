-- Last-year expense-to-income ratio and tier per holder.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses), totals AS (
  SELECT owner, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS i, CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS x
  FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY owner)
SELECT owner, i > 0 AS has_income, CASE WHEN i > 0 THEN CAST(x AS DOUBLE) / CAST(i AS DOUBLE) ELSE 0.0 END AS ratio,
       CASE WHEN i <= 0 OR x * 2 <= i THEN 'excellent' WHEN x * 10 <= i * 7 THEN 'good' ELSE 'high' END AS tier
FROM totals
