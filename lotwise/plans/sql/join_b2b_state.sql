-- Each shipment row with its order's first business bill-to state.
WITH f AS (SELECT order_id, arg_min_null(bill_to_state, seq) AS bill_state FROM b2b GROUP BY order_id)
SELECT s.seq, s.order_id, f.bill_state FROM shipments s LEFT JOIN f ON f.order_id = s.order_id
