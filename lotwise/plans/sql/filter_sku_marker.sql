-- Order lines whose SKU contains FBA (case-sensitive).
SELECT seq, order_id, sku FROM order_lines WHERE contains(sku, 'FBA')
