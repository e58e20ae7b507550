-- Last-year income, spending and savings per 30 days.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses), totals AS (
  SELECT owner, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS i, CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS x
  FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY owner)
SELECT owner, 366 AS days, CAST(i AS DOUBLE) * 30 / 366 AS monthly_income, CAST(x AS DOUBLE) * 30 / 366 AS monthly_expense,
       CAST(i AS DOUBLE) * 30 / 366 - CAST(x AS DOUBLE) * 30 / 366 AS monthly_savings
FROM totals
