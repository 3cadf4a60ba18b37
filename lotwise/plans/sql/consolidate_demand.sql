-- Stock units per (order, listing SKU) of unbilled shipments, with first non-NULL attributes.
WITH kept AS (
  SELECT s.seq, s.order_id, s.sku, s.qty, s.fc FROM shipments s
  WHERE s.fc IS DISTINCT FROM 'XHJW'
    AND NOT EXISTS (
      SELECT 1 FROM billed b
      WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
        AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc)),
pairs AS (
  SELECT k.seq, p.seq AS product_seq, k.order_id, k.sku, k.qty * p.moq AS qty, k.fc, p.moq, p.stock_sku
  FROM kept k LEFT JOIN products p ON p.sku = k.sku
  WHERE k.order_id IS NOT NULL AND k.sku IS NOT NULL)
SELECT order_id, sku, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS qty,
  arg_min(fc, (seq, COALESCE(product_seq, -1))) FILTER (WHERE fc IS NOT NULL) AS fc,
  arg_min(moq, (seq, COALESCE(product_seq, -1))) FILTER (WHERE moq IS NOT NULL) AS moq,
  arg_min(stock_sku, (seq, COALESCE(product_seq, -1))) FILTER (WHERE stock_sku IS NOT NULL) AS stock_sku,
  COUNT(*) AS rows
FROM pairs GROUP BY order_id, sku
