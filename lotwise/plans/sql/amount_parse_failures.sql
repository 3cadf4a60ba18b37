-- Amounts present but not plain numbers, one row per (line, amount column).
WITH u AS (
  SELECT seq, 'item_price' AS "column", order_id, sku, item_price AS raw_value FROM order_lines
  UNION ALL SELECT seq, 'shipping_price', order_id, sku, shipping_price FROM order_lines
  UNION ALL SELECT seq, 'gift_wrap_price', order_id, sku, gift_wrap_price FROM order_lines
  UNION ALL SELECT seq, 'item_promotion_discount', order_id, sku, item_promotion_discount FROM order_lines
  UNION ALL SELECT seq, 'ship_promotion_discount', order_id, sku, ship_promotion_discount FROM order_lines)
SELECT seq, "column", order_id, sku, raw_value FROM u
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '\s*')
  AND NOT regexp_full_match(raw_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
