-- Income per holder per week, month and year.
WITH r AS (SELECT owner, amount, date FROM income WHERE owner IS NOT NULL AND date IS NOT NULL),
k AS (SELECT owner, amount, 'week' AS grain, CAST(date_trunc('week', date) AS DATE) AS period_start FROM r
      UNION ALL SELECT owner, amount, 'month', CAST(date_trunc('month', date) AS DATE) FROM r
      UNION ALL SELECT owner, amount, 'year', CAST(date_trunc('year', date) AS DATE) FROM r)
SELECT owner, grain, period_start, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS rows
FROM k GROUP BY ALL
