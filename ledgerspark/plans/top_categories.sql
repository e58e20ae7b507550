-- Last-year largest income source and expense category per holder.
WITH rows AS (SELECT owner, date, amount AS income, CAST(NULL AS DECIMAL(18,2)) AS expense, 'Income' AS type, source AS category FROM income
  UNION ALL
  SELECT owner, date, CAST(NULL AS DECIMAL(18,2)), amount, 'Expense', category FROM expenses),
g AS (SELECT owner, type, category, CAST(sum(coalesce(income, expense)) AS DECIMAL(38,2)) AS amount
      FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
s AS (SELECT *, sum(amount) OVER (PARTITION BY owner, type) AS side FROM g),
shares AS (SELECT owner, type, category, amount,
                  CAST(amount AS DOUBLE) / nullif(CAST(side AS DOUBLE), 0) * 100 AS pct
           FROM s WHERE category IS NOT NULL), totals AS (
  SELECT owner, CAST(coalesce(sum(income), 0) AS DECIMAL(38,2)) AS i, CAST(coalesce(sum(expense), 0) AS DECIMAL(38,2)) AS x
  FROM rows WHERE owner IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY owner),
best AS (SELECT owner, type, category, amount, pct,
                row_number() OVER (PARTITION BY owner, type ORDER BY amount DESC NULLS LAST, category) AS rn
         FROM shares),
sides AS (SELECT owner, t.type FROM totals CROSS JOIN (VALUES ('Income'), ('Expense')) t(type))
SELECT sides.owner, sides.type, coalesce(b.category, 'N/A') AS top, b.amount, b.pct
FROM sides LEFT JOIN best b ON b.owner = sides.owner AND b.type = sides.type AND b.rn = 1
