-- Order lines shipped or shipping.
SELECT seq, order_id, item_status FROM order_lines WHERE item_status IN ('Shipping', 'Shipped')
