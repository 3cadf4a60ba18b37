-- Monthly invoice and tax amounts per report, kind of transaction, buyer state and tax rate.
WITH r AS (
  SELECT 'b2c' AS report, transaction_type, invoice_date, ship_to_state AS state, sku, invoice_amount FROM b2c
  UNION ALL SELECT 'b2b', transaction_type, invoice_date, bill_to_state, sku, invoice_amount FROM b2b),
p AS (SELECT sku, arg_min_null(gst_rate, seq) AS gst_rate FROM products GROUP BY sku)
SELECT r.report, r.transaction_type, CAST(date_trunc('month', r.invoice_date) AS DATE) AS month, upper(trim(r.state, ' ')) AS state, p.gst_rate,
  count(*) AS lines, sum(r.invoice_amount) AS invoice_amt, sum(r.invoice_amount * p.gst_rate / (1 + p.gst_rate)) AS tax_amt
FROM r LEFT JOIN p ON p.sku = r.sku WHERE r.transaction_type IN ('Shipment', 'Refund') GROUP BY ALL
