-- Last-year amount and share of side total per holder, type and category.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses),
g AS (SELECT owner, type, category, CAST(sum(coalesce(income, expense)) AS DECIMAL(38,2)) AS amount
      FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
s AS (SELECT *, sum(amount) OVER (PARTITION BY owner, type) AS side FROM g),
shares AS (SELECT owner, type, category, amount,
                  CAST(amount AS DOUBLE) / nullif(CAST(side AS DOUBLE), 0) * 100 AS pct
           FROM s WHERE category IS NOT NULL)
SELECT * FROM shares
