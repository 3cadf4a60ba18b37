-- Unbilled, enriched demand per (order, listing SKU): stock units summed over every
-- shipment x listing x billable order line pair; other columns first non-NULL by
-- (shipment seq, product seq, order line seq).
WITH kept AS (
  SELECT s.seq, s.order_id, s.sku, s.qty, s.fc FROM shipments s
  WHERE s.fc IS DISTINCT FROM 'XHJW'
    AND NOT EXISTS (
      SELECT 1 FROM billed b
      WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
        AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc)),
c AS (SELECT order_id, arg_min_null(ship_to_state, seq) AS st FROM b2c GROUP BY order_id),
b AS (SELECT order_id, arg_min_null(bill_to_state, seq) AS st FROM b2b GROUP BY order_id),
a AS (
  SELECT seq, order_id, sku,
    CASE WHEN regexp_full_match(item_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS ip,
    CASE WHEN regexp_full_match(shipping_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(shipping_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS sp,
    CASE WHEN regexp_full_match(gift_wrap_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(gift_wrap_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS gp,
    CASE WHEN regexp_full_match(item_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS ipd,
    CASE WHEN regexp_full_match(ship_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(ship_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS spd
  FROM order_lines WHERE contains(sku, 'FBA') AND item_status IN ('Shipping', 'Shipped')),
n AS (SELECT seq AS line_seq, order_id, sku, ((((ip + sp) + gp) - ipd) - spd) AS net_amt FROM a),
rows AS (
  SELECT k.seq, p.seq AS product_seq, n.line_seq, k.order_id, k.sku, k.qty * p.moq AS qty, k.fc,
         p.moq, p.stock_sku, COALESCE(c.st, b.st) AS ship_state, n.net_amt
  FROM kept k
  LEFT JOIN products p ON p.sku = k.sku
  LEFT JOIN c ON c.order_id = k.order_id
  LEFT JOIN b ON b.order_id = k.order_id
  LEFT JOIN n ON n.order_id = k.order_id AND n.sku = k.sku
  WHERE k.order_id IS NOT NULL AND k.sku IS NOT NULL),
coded AS (
  SELECT *,
    CASE WHEN (starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM')) AND upper(ship_state) = 'MAHARASHTRA' THEN 'AMAZON(MAHARASHTRA)'
         WHEN starts_with(fc, 'BLR') AND upper(ship_state) = 'KARNATAKA' THEN 'AMAZON(KARNATAKA)'
         WHEN starts_with(fc, 'AMD') AND upper(ship_state) = 'GUJARAT' THEN 'AMAZON(GUJARAT)'
         WHEN starts_with(fc, 'DEL') AND upper(ship_state) = 'HARYANA' THEN 'AMAZON(HARYANA)'
         ELSE 'AMAZON(OMS)' END AS code1,
    CASE WHEN (starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM')) AND upper(ship_state) = 'MAHARASHTRA' THEN '1234567890'
         WHEN starts_with(fc, 'BLR') AND upper(ship_state) = 'KARNATAKA' THEN '1234567892'
         WHEN starts_with(fc, 'AMD') AND upper(ship_state) = 'GUJARAT' THEN '1234567894'
         WHEN starts_with(fc, 'DEL') AND upper(ship_state) = 'HARYANA' THEN '1234567893'
         ELSE '1234567891' END AS code2,
    (seq, COALESCE(product_seq, -1), COALESCE(line_seq, -1)) AS ord
  FROM rows)
SELECT order_id, sku, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS qty,
  arg_min(fc, ord) FILTER (WHERE fc IS NOT NULL) AS fc,
  arg_min(moq, ord) FILTER (WHERE moq IS NOT NULL) AS moq,
  arg_min(stock_sku, ord) FILTER (WHERE stock_sku IS NOT NULL) AS stock_sku,
  arg_min(ship_state, ord) FILTER (WHERE ship_state IS NOT NULL) AS ship_state,
  arg_min(net_amt, ord) FILTER (WHERE net_amt IS NOT NULL) AS net_amt,
  arg_min(code1, ord) AS code1,
  arg_min(code2, ord) AS code2
FROM coded GROUP BY order_id, sku
