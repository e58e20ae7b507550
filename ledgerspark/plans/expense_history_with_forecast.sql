-- Actual monthly spending per holder followed by three straight-line forecast months.
WITH m AS (SELECT owner, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(amount) AS DOUBLE) AS actual
           FROM expenses WHERE owner IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
i AS (SELECT *, CAST(row_number() OVER (PARTITION BY owner ORDER BY month) - 1 AS DOUBLE) AS idx FROM m),
f AS (SELECT owner, count(*) AS n, max(month) AS last_month,
             CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(actual, idx) END AS b,
             CASE WHEN count(*) = 1 THEN avg(actual) ELSE regr_intercept(actual, idx) END AS a
      FROM i GROUP BY owner)
SELECT owner, strftime(month, '%Y-%m') AS period, actual, CAST(NULL AS DOUBLE) AS predicted FROM m
UNION ALL
SELECT owner, strftime(last_month + to_months(k), '%Y-%m'), NULL, a + b * (n - 1 + k)
FROM f CROSS JOIN (VALUES (1), (2), (3)) t(k)
