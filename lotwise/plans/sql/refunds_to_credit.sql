-- Refund rows of both tax reports with the account of their item's first shipment.
WITH r AS (
  SELECT 'b2c' AS report, seq, order_id, sku, quantity, invoice_amount FROM b2c WHERE transaction_type = 'Refund'
  UNION ALL SELECT 'b2b', seq, order_id, sku, quantity, invoice_amount FROM b2b WHERE transaction_type = 'Refund'),
f AS (
  SELECT order_id, sku, min(seq) AS seq FROM shipments WHERE fc IS DISTINCT FROM 'XHJW' GROUP BY order_id, sku)
SELECT r.*,
  EXISTS (SELECT 1 FROM billed b WHERE b.order_id = r.order_id AND b.sku = r.sku) AS billed, n.code1, c.code2
FROM r LEFT JOIN f ON f.order_id = r.order_id AND f.sku = r.sku
LEFT JOIN ({assign_account_name}) n ON n.seq = f.seq LEFT JOIN ({assign_account_number}) c ON c.seq = f.seq
