-- Each shipment row with its order's first consumer ship-to state.
WITH f AS (SELECT order_id, arg_min_null(ship_to_state, seq) AS ship_state FROM b2c GROUP BY order_id)
SELECT s.seq, s.order_id, f.ship_state FROM shipments s LEFT JOIN f ON f.order_id = s.order_id
