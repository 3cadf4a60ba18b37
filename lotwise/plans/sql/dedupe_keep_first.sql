-- The lowest-seq consumer tax row of each order.
SELECT seq, invoice_number, invoice_date, transaction_type, order_id, sku, quantity,
       invoice_amount, ship_to_city, ship_to_state, ship_to_postal_code
FROM b2c QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq) = 1
