-- Expenses that repeat an earlier one.
SELECT id, first_id, copy_no, owner, date, amount, description FROM (
  SELECT *, min(id) OVER same AS first_id, row_number() OVER (same ORDER BY id) - 1 AS copy_no FROM expenses
  WHERE owner IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND description IS NOT NULL
  WINDOW same AS (PARTITION BY owner, date, amount, description))
WHERE copy_no > 0
