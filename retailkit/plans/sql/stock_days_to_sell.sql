SELECT product_category, strftime(created_at, '%Y-%m') AS month_year, count(*) AS units,
       count(sold_at) AS sold_units,
       avg((epoch_us(sold_at) - epoch_us(created_at)) / 86400000000.0) AS avg_days_to_sell,
       CAST(count(sold_at) AS DOUBLE) / count(*) AS sell_through
FROM stock_units
GROUP BY 1, 2
