-- Each shipment row with the net amount of every matching billable order line.
WITH a AS (
  SELECT seq, order_id, sku,
    CASE WHEN regexp_full_match(item_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS ip,
    CASE WHEN regexp_full_match(shipping_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(shipping_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS sp,
    CASE WHEN regexp_full_match(gift_wrap_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(gift_wrap_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS gp,
    CASE WHEN regexp_full_match(item_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS ipd,
    CASE WHEN regexp_full_match(ship_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(ship_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS spd
  FROM order_lines WHERE contains(sku, 'FBA') AND item_status IN ('Shipping', 'Shipped')),
n AS (SELECT seq, order_id, sku, ((((ip + sp) + gp) - ipd) - spd) AS net_amt FROM a)
SELECT s.seq, n.seq AS line_seq, n.net_amt
FROM shipments s LEFT JOIN n ON n.order_id = s.order_id AND n.sku = s.sku
