-- Every routed demand with every stock lot of its region and warehouse SKU.
WITH demand AS ({billing_demand}),
routed AS (
  SELECT *, CASE WHEN starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM') THEN 'MAHARASHTRA'
                 WHEN starts_with(fc, 'BLR') THEN 'KARNATAKA'
                 WHEN starts_with(fc, 'AMD') THEN 'GUJARAT'
                 WHEN starts_with(fc, 'DEL') THEN 'HARYANA' END AS region
  FROM demand)
SELECT r.region, r.order_id, r.sku, r.qty, r.stock_sku, s.seq AS lot_seq, s.scancode, s.mrp, s.stock
FROM routed r LEFT JOIN stock s ON s.region = r.region AND s.stock_sku = r.stock_sku
WHERE r.region IS NOT NULL
