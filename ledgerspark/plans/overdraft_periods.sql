-- Unbroken stretches of days with a balance below 0.
WITH days AS (
  SELECT owner, date, sum(amount) AS change FROM (
    SELECT owner, date, amount FROM income UNION ALL SELECT owner, date, -amount FROM expenses)
  WHERE owner IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL GROUP BY owner, date),
bal AS (SELECT owner, date, sum(change) OVER (PARTITION BY owner ORDER BY date) AS balance FROM days),
neg AS (SELECT * FROM bal WHERE balance < 0),
ends AS (
  SELECT n.*, (SELECT max(b.date) FROM bal b WHERE b.owner = n.owner AND b.date < n.date AND b.balance >= 0) AS after_good,
         (SELECT min(b.date) FROM bal b WHERE b.owner = n.owner AND b.date > n.date AND b.balance >= 0) AS good_again
  FROM neg n)
SELECT owner, min(date) AS start_date, CAST(good_again - INTERVAL 1 DAY AS DATE) AS end_date, CAST(min(balance) AS DECIMAL(38,2)) AS lowest
FROM ends GROUP BY owner, after_good, good_again
