-- Shipment lines exported more than once, and whether all copies agree.
SELECT shipment_item_id, COUNT(*) AS rows, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       COUNT(DISTINCT (order_id, sku, qty, fc)) = 1 AS same_content
FROM shipments GROUP BY shipment_item_id HAVING COUNT(*) >= 2
