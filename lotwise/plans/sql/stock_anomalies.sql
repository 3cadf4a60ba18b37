-- One row per (stock row, issue) for values that change allocation silently.
WITH s AS (
  SELECT st.*,
    CASE WHEN scancode IS NOT NULL THEN COUNT(*) OVER (PARTITION BY region, stock_sku, scancode) END AS in_pool,
    CASE WHEN scancode IS NOT NULL THEN COUNT(DISTINCT stock_sku) OVER (PARTITION BY region, scancode) END AS skus
  FROM stock st),
i AS (
  SELECT seq, 'null_stock' AS issue FROM s WHERE stock IS NULL
  UNION ALL SELECT seq, 'negative_stock' FROM s WHERE stock < 0
  UNION ALL SELECT seq, 'null_mrp' FROM s WHERE mrp IS NULL
  UNION ALL SELECT seq, 'zero_mrp' FROM s WHERE mrp = 0
  UNION ALL SELECT seq, 'null_scancode' FROM s WHERE scancode IS NULL
  UNION ALL SELECT seq, 'repeated_scancode' FROM s WHERE in_pool > 1
  UNION ALL SELECT seq, 'shared_scancode' FROM s WHERE skus > 1)
SELECT s.seq AS lot_seq, i.issue, s.region, s.stock_sku, s.scancode, s.mrp, s.stock
FROM i JOIN s ON s.seq = i.seq
