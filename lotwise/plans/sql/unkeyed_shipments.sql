-- Unbilled shipment rows outside the excluded centre lacking an order id or SKU.
SELECT s.seq, s.shipment_item_id, s.order_id, s.sku, s.qty, s.fc FROM shipments s
WHERE s.fc IS DISTINCT FROM 'XHJW' AND (s.order_id IS NULL OR s.sku IS NULL)
  AND NOT EXISTS (
    SELECT 1 FROM billed b
    WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
      AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc)
