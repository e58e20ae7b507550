-- Company name to symbol, first list row winning.
SELECT company_name, position, symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY position) AS rn
  FROM companies WHERE company_name IS NOT NULL) WHERE rn = 1
