-- Last-year income, spending, net, savings rate and tier per holder.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses), totals AS (
  SELECT owner, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS i, CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS x
  FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY owner)
SELECT owner, DATE '2024-01-01' AS start, DATE '2024-12-31' AS "end", i AS total_income, x AS total_expense,
       CAST(i - x AS DECIMAL(38,2)) AS net_balance,
       CASE WHEN i > 0 THEN CAST(i - x AS DOUBLE) / CAST(i AS DOUBLE) * 100 ELSE 0.0 END AS savings_rate,
       CASE WHEN i > 0 AND (i - x) * 5 >= i THEN 'excellent' WHEN i > 0 AND (i - x) * 10 >= i THEN 'good'
            ELSE 'review' END AS tier
FROM totals
