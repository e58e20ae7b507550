-- One row per stored row and rule that it breaks, as of 2024-12-31.
WITH owned AS (
  SELECT 'expenses' AS table_name, id, owner FROM expenses UNION ALL SELECT 'income', id, owner FROM income
  UNION ALL SELECT 'sources', id, owner FROM sources UNION ALL SELECT 'goals', id, owner FROM goals
  UNION ALL SELECT 'stock_purchases', id, owner FROM stock_purchases)
SELECT table_name, id, 'unknown_owner' AS rule FROM owned o WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.username = o.owner)
UNION ALL SELECT 'expenses', id, 'bad_amount' FROM expenses WHERE amount IS NULL OR amount < 0
UNION ALL SELECT 'income', id, 'bad_amount' FROM income WHERE amount IS NULL OR amount < 0
UNION ALL SELECT 'goals', id, 'bad_amount' FROM goals WHERE goal_amount <= 0
UNION ALL SELECT 'expenses', id, 'bad_date' FROM expenses WHERE date IS NULL OR date > DATE '2024-12-31'
UNION ALL SELECT 'income', id, 'bad_date' FROM income WHERE date IS NULL OR date > DATE '2024-12-31'
UNION ALL SELECT 'income', id, 'unregistered_source' FROM income i
  WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.owner = i.owner AND s.name = i.source)
UNION ALL SELECT 'sources', id, 'blank_text' FROM sources WHERE NOT coalesce(regexp_matches(name, '[^\s\p{Z}\x{0B}\x{85}]'), false)
UNION ALL SELECT 'goals', id, 'blank_text' FROM goals WHERE NOT coalesce(regexp_matches(description, '[^\s\p{Z}\x{0B}\x{85}]'), false)
UNION ALL SELECT 'goals', id, 'bad_saved' FROM goals WHERE saved_amount < 0 OR saved_amount > goal_amount
UNION ALL SELECT 'stock_purchases', id, 'bad_quantity' FROM stock_purchases WHERE quantity IS NULL OR quantity < 1
