-- Lots after the last sell post per lot.
WITH e AS (SELECT DISTINCT * FROM form_posts WHERE form = 'stock_sell'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY seq DESC) AS rn
                     FROM e WHERE lot_id IS NOT NULL) WHERE rn = 1)
SELECT x.id, x.owner, x.stock_symbol, x.stock_name, x.purchase_date, x.quantity, x.purchase_price,
       CASE WHEN k.lot_id IS NULL THEN x.sold ELSE true END AS sold,
       CASE WHEN k.lot_id IS NULL THEN x.sell_price ELSE k.payload.price END AS sell_price,
       CASE WHEN k.lot_id IS NULL THEN x.sell_date ELSE k.payload.date END AS sell_date
FROM stock_purchases x LEFT JOIN k ON k.lot_id = x.id
