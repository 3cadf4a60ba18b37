-- Shipment rows whose centre is not exactly XHJW (NULL centre kept).
SELECT seq, order_id, sku, qty, fc FROM shipments WHERE fc IS DISTINCT FROM 'XHJW'
