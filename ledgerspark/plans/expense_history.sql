-- Expenses newest first per holder, serials fixed in id order.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY id) AS sr_no FROM expenses WHERE owner IS NOT NULL)
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY date DESC NULLS LAST, sr_no) AS position,
       sr_no, amount, date, category, description FROM s
