-- Income per source and spending per category per holder and month.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses)
SELECT owner, strftime(date, '%Y-%m') AS period, type, category,
       CAST(sum(coalesce(income, expense)) AS DECIMAL(38,2)) AS amount
FROM rows WHERE owner IS NOT NULL AND date IS NOT NULL GROUP BY ALL
