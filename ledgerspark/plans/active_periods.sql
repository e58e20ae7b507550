-- Months with any ledger row per holder, numbered in order.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses),
m AS (SELECT DISTINCT owner, strftime(date, '%Y-%m') AS period FROM rows WHERE owner IS NOT NULL AND date IS NOT NULL)
SELECT owner, period, CAST(row_number() OVER (PARTITION BY owner ORDER BY period) AS INTEGER) AS position FROM m
