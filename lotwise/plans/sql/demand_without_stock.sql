-- Routed positive demand whose region holds no stock row for its warehouse SKU.
WITH demand AS ({billing_demand}),
routed AS (
  SELECT *, CASE WHEN starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM') THEN 'MAHARASHTRA'
                 WHEN starts_with(fc, 'BLR') THEN 'KARNATAKA'
                 WHEN starts_with(fc, 'AMD') THEN 'GUJARAT'
                 WHEN starts_with(fc, 'DEL') THEN 'HARYANA' END AS region
  FROM demand)
SELECT r.region, r.order_id, r.sku, r.stock_sku, r.qty FROM routed r
WHERE r.region IS NOT NULL AND r.qty > 0
  AND NOT EXISTS (SELECT 1 FROM stock s WHERE s.region = r.region AND s.stock_sku = r.stock_sku)
