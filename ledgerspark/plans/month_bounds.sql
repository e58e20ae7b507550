-- First day, last day and length of each month in the ledgers.
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS first_day
           FROM (SELECT date FROM income UNION ALL SELECT date FROM expenses) WHERE date IS NOT NULL)
SELECT strftime(first_day, '%Y-%m') AS period, first_day, last_day(first_day) AS last_day,
       CAST(last_day(first_day) - first_day + 1 AS INTEGER) AS days FROM m
