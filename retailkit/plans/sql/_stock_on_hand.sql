SELECT product_id, count(*) AS units, count(*) FILTER (WHERE sold_at IS NULL) AS on_hand,
       CAST(sum(cost) FILTER (WHERE sold_at IS NULL) AS DECIMAL(28,2)) AS on_hand_cost,
       CAST(count(*) - count(*) FILTER (WHERE sold_at IS NULL) AS DOUBLE) / count(*) AS sell_through
FROM stock_units GROUP BY product_id
