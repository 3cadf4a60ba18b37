-- Orders whose consumer tax rows name two or more distinct ship-to states.
SELECT order_id, list_sort(list_distinct(list(ship_to_state))) AS states,
       arg_min_null(ship_to_state, seq) AS first_state
FROM b2c GROUP BY order_id HAVING COUNT(DISTINCT ship_to_state) >= 2
