-- The five order amounts as doubles; text that is not a plain number becomes 0.
SELECT seq,
  CASE WHEN regexp_full_match(item_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS item_price,
  CASE WHEN regexp_full_match(shipping_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(shipping_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS shipping_price,
  CASE WHEN regexp_full_match(gift_wrap_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(gift_wrap_price, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS gift_wrap_price,
  CASE WHEN regexp_full_match(item_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(item_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS item_promotion_discount,
  CASE WHEN regexp_full_match(ship_promotion_discount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(ship_promotion_discount, E' \t\n\r\f\v') AS DOUBLE) ELSE 0.0 END AS ship_promotion_discount
FROM order_lines
