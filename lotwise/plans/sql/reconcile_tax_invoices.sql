-- Charged against invoiced amounts of every shipped item, with the first outcome that holds.
WITH r AS (
  SELECT order_id, sku, 'Order' AS kind, net_amt AS amount FROM ({net_amount}) n
  UNION ALL SELECT order_id, sku, transaction_type, invoice_amount FROM b2c
    WHERE contains(sku, 'FBA') AND transaction_type IN ('Shipment', 'Refund')
  UNION ALL SELECT order_id, sku, transaction_type, invoice_amount FROM b2b
    WHERE contains(sku, 'FBA') AND transaction_type IN ('Shipment', 'Refund')),
s AS (
  SELECT order_id, sku, sum(amount) FILTER (kind = 'Order') AS order_amt,
    sum(amount) FILTER (kind = 'Shipment') AS invoiced_amt, sum(amount) FILTER (kind = 'Refund') AS refunded_amt
  FROM r GROUP BY order_id, sku)
SELECT *, CASE WHEN invoiced_amt IS NULL THEN 'no_invoice' WHEN order_amt IS NULL THEN 'no_order'
               WHEN abs(order_amt - invoiced_amt) < 0.005 THEN 'equal' ELSE 'different' END AS outcome
FROM s
