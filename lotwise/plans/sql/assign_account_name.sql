-- Billing account name per shipment row from its centre prefix and resolved buyer state.
WITH c AS (SELECT order_id, arg_min_null(ship_to_state, seq) AS st FROM b2c GROUP BY order_id),
     b AS (SELECT order_id, arg_min_null(bill_to_state, seq) AS st FROM b2b GROUP BY order_id),
     s AS (SELECT sh.seq, sh.fc, COALESCE(c.st, b.st) AS ship_state FROM shipments sh
           LEFT JOIN c ON c.order_id = sh.order_id LEFT JOIN b ON b.order_id = sh.order_id)
SELECT seq, fc, ship_state,
  CASE WHEN (starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM')) AND upper(ship_state) = 'MAHARASHTRA' THEN 'AMAZON(MAHARASHTRA)'
       WHEN starts_with(fc, 'BLR') AND upper(ship_state) = 'KARNATAKA' THEN 'AMAZON(KARNATAKA)'
       WHEN starts_with(fc, 'AMD') AND upper(ship_state) = 'GUJARAT' THEN 'AMAZON(GUJARAT)'
       WHEN starts_with(fc, 'DEL') AND upper(ship_state) = 'HARYANA' THEN 'AMAZON(HARYANA)'
       ELSE 'AMAZON(OMS)' END AS code1
FROM s
