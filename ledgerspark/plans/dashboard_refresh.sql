-- All-time income, expense and remaining savings per holder.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses)
SELECT owner, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS total_income,
       CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS total_expense,
       CAST(coalesce(sum(income), 0) - coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS remaining
FROM rows WHERE owner IS NOT NULL GROUP BY owner
