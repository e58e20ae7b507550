-- Income and spending per holder and calendar month, years merged.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses)
SELECT owner, CAST(month(date) AS INTEGER) AS month_no, monthname(date) AS month_name,
       CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS income,
       CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS expense
FROM rows WHERE owner IS NOT NULL AND date IS NOT NULL GROUP BY owner, month(date), monthname(date)
