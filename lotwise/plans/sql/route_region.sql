-- Stock region of each demand row by centre prefix alone (NULL when unrouted).
WITH demand AS ({billing_demand})
SELECT order_id, sku, fc,
  CASE WHEN starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM') THEN 'MAHARASHTRA'
       WHEN starts_with(fc, 'BLR') THEN 'KARNATAKA'
       WHEN starts_with(fc, 'AMD') THEN 'GUJARAT'
       WHEN starts_with(fc, 'DEL') THEN 'HARYANA' END AS region
FROM demand
