-- Units sold in stock units for every shipment-listing pair.
SELECT s.seq, p.seq AS product_seq, s.sku, s.qty, p.moq, s.qty * p.moq AS qty_units
FROM shipments s LEFT JOIN products p ON p.sku = s.sku
