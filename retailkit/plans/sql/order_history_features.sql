WITH bought AS (
  SELECT o.user_id, o.created_at AS ordered_at, i.created_at AS sold_at, i.returned_at, i.sale_price
  FROM @distinct_items i JOIN shop_orders o USING (order_id)
), past_orders AS (
  SELECT o.order_id, count(p.order_id) AS n, max(p.created_at) AS latest
  FROM shop_orders o LEFT JOIN shop_orders p ON p.user_id = o.user_id AND p.created_at < o.created_at
  GROUP BY o.order_id
), past_items AS (
  SELECT o.order_id, count(*) AS n, coalesce(sum(b.sale_price), 0) AS spend, count(*) FILTER (b.returned_at < o.created_at) AS returns
  FROM shop_orders o JOIN bought b ON b.user_id = o.user_id AND b.ordered_at < o.created_at AND b.sold_at < o.created_at
  GROUP BY o.order_id
)
SELECT o.order_id, o.user_id, o.created_at, p.n AS earlier_orders,
       CAST(floor(date_diff('microsecond', p.latest, o.created_at) / 86400000000) AS BIGINT) AS days_since_last,
       coalesce(i.n, 0) AS earlier_items, coalesce(i.spend, 0) AS earlier_spend, coalesce(i.returns, 0) AS earlier_returns
FROM shop_orders o JOIN past_orders p USING (order_id) LEFT JOIN past_items i USING (order_id)
WHERE o.user_id IS NOT NULL
