-- Shipped, unbilled listing SKUs that no product row gives a pack size.
WITH kept AS (
  SELECT s.* FROM shipments s
  WHERE s.fc IS DISTINCT FROM 'XHJW' AND s.sku IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM billed b
      WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
        AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc))
SELECT sku, COUNT(*) AS shipment_rows, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS units_sold
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = k.sku AND p.moq IS NOT NULL)
GROUP BY sku
