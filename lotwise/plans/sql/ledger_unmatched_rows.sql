-- Ledger rows, repeats included, equal to no shipment row.
SELECT b.order_id, b.sku, b.qty, b.fc, b.shipment_date, b.fulfilment_ref FROM billed b
WHERE NOT EXISTS (
  SELECT 1 FROM shipments s
  WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
    AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc)
