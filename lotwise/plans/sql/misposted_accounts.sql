-- Unbilled shipments whose account would be another one without stray spaces or letter case.
WITH n AS (
  SELECT u.*, a.ship_state, a.code1, upper(trim(u.fc, ' ')) AS centre, upper(trim(a.ship_state, ' ')) AS state
  FROM ({anti_join_billed}) u JOIN ({assign_account_name}) a ON a.seq = u.seq WHERE u.fc IS DISTINCT FROM 'XHJW'),
i AS (
  SELECT *, CASE WHEN (starts_with(centre, 'PNQ') OR starts_with(centre, 'BOM')) AND state = 'MAHARASHTRA' THEN 'AMAZON(MAHARASHTRA)'
       WHEN starts_with(centre, 'BLR') AND state = 'KARNATAKA' THEN 'AMAZON(KARNATAKA)'
       WHEN starts_with(centre, 'AMD') AND state = 'GUJARAT' THEN 'AMAZON(GUJARAT)'
       WHEN starts_with(centre, 'DEL') AND state = 'HARYANA' THEN 'AMAZON(HARYANA)'
       ELSE 'AMAZON(OMS)' END AS intended_code1 FROM n)
SELECT seq, order_id, sku, qty, fc, ship_state, code1, intended_code1 FROM i WHERE code1 <> intended_code1
