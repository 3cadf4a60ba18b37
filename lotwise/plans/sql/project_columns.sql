-- Shipment rows reduced to position and the four report columns.
SELECT seq, order_id, sku, qty, fc FROM shipments
