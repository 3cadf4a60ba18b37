-- One buyer state per shipped order: first consumer ship-to state, else first business bill-to state.
WITH c AS (SELECT order_id, arg_min_null(ship_to_state, seq) AS st FROM b2c GROUP BY order_id),
     b AS (SELECT order_id, arg_min_null(bill_to_state, seq) AS st FROM b2b GROUP BY order_id),
     o AS (SELECT DISTINCT order_id FROM shipments WHERE order_id IS NOT NULL)
SELECT o.order_id, COALESCE(c.st, b.st) AS ship_state
FROM o LEFT JOIN c ON c.order_id = o.order_id LEFT JOIN b ON b.order_id = o.order_id
