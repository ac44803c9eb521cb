SELECT strftime(created_at, '%Y-%m') AS month_year,
       count(shipped_at) AS shipped,
       avg(epoch(shipped_at) - epoch(created_at)) / 3600.0 AS hours_to_ship,
       count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL) AS delivered,
       avg(epoch(delivered_at) - epoch(shipped_at)) / 3600.0 AS hours_to_deliver
FROM shop_orders GROUP BY 1
