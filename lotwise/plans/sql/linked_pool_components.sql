-- Each region's warehouse-SKU pools linked through shared non-NULL scancodes, transitively:
-- component is the smallest stock_sku reachable, pools the size of the reachable set.
WITH RECURSIVE
pools AS (SELECT DISTINCT region, stock_sku FROM stock WHERE stock_sku IS NOT NULL),
codes AS (SELECT DISTINCT region, stock_sku, scancode FROM stock WHERE stock_sku IS NOT NULL AND scancode IS NOT NULL),
edges AS (
  SELECT a.region, a.stock_sku AS src, b.stock_sku AS dst
  FROM codes a JOIN codes b ON a.region = b.region AND a.scancode = b.scancode AND a.stock_sku <> b.stock_sku),
reach(region, src, dst) AS (
  SELECT region, stock_sku, stock_sku FROM pools
  UNION
  SELECT r.region, r.src, e.dst FROM reach r JOIN edges e ON e.region = r.region AND e.src = r.dst)
SELECT region, src AS stock_sku, MIN(dst) AS component, COUNT(DISTINCT dst) AS pools
FROM reach GROUP BY region, src
