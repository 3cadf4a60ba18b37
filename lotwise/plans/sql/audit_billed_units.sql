-- Items whose billed units differ from the units shipped and not yet in the ledger.
WITH kept AS (
  SELECT * FROM shipments WHERE fc IS DISTINCT FROM 'XHJW' AND order_id IS NOT NULL AND sku IS NOT NULL),
once AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY order_id, sku, shipment_item_id ORDER BY seq) = 1),
items AS (SELECT order_id, sku, coalesce(sum(qty), 0)::BIGINT AS shipped_units FROM once GROUP BY ALL),
entries AS (
  SELECT DISTINCT b.order_id, b.sku, b.fulfilment_ref, b.qty FROM billed b
  WHERE EXISTS (SELECT 1 FROM kept k WHERE k.order_id = b.order_id AND k.sku = b.sku AND k.shipment_date = b.shipment_date)),
ledger AS (SELECT order_id, sku, sum(qty) AS units FROM entries GROUP BY ALL),
packs AS (SELECT sku, arg_min(moq, seq) FILTER (moq IS NOT NULL) AS pack FROM products GROUP BY sku),
counted AS (
  SELECT i.*, coalesce(l.units, 0)::BIGINT AS ledger_units, p.pack::BIGINT AS pack,
    coalesce((i.shipped_units - coalesce(l.units, 0)) * p.pack, 0)::BIGINT AS due_units, coalesce(d.qty, 0)::BIGINT AS run_units
  FROM items i LEFT JOIN ledger l USING (order_id, sku) LEFT JOIN packs p USING (sku)
  LEFT JOIN ({billing_demand}) d USING (order_id, sku))
SELECT * FROM counted WHERE due_units <> run_units
