-- Shipment rows the ledger covers, with the number of equal ledger rows.
SELECT s.seq, s.order_id, s.sku, s.qty, s.fc, COUNT(*) AS ledger_rows
FROM shipments s JOIN billed b
  ON b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
 AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc
GROUP BY s.seq, s.order_id, s.sku, s.qty, s.fc
