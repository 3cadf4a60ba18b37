-- Shipment rows that no ledger row equals on order, SKU, quantity and centre (NULL equals NULL).
SELECT s.seq, s.order_id, s.sku, s.qty, s.fc FROM shipments s
WHERE NOT EXISTS (
  SELECT 1 FROM billed b
  WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
    AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc)
