-- Shipment rows with every product row of the same listing SKU.
SELECT s.seq, p.seq AS product_seq, s.sku, p.moq, p.stock_sku
FROM shipments s LEFT JOIN products p ON p.sku = s.sku
