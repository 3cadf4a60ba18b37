-- Listing SKUs present on two or more product rows.
SELECT sku, COUNT(*) AS rows, COUNT(DISTINCT moq) AS moq_values,
       COUNT(DISTINCT stock_sku) AS stock_sku_values, MIN(seq) AS first_seq
FROM products GROUP BY sku HAVING COUNT(*) >= 2
