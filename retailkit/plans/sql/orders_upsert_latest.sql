SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY greatest(returned_at, delivered_at, shipped_at, created_at) DESC NULLS LAST) AS _rn
  FROM shop_orders
) WHERE _rn = 1
