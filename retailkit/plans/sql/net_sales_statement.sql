WITH kept AS (
  SELECT i.*, coalesce(s.cost, 0) AS unit_cost
  FROM @distinct_items i LEFT JOIN stock_units s ON s.id = i.inventory_item_id
  WHERE i.status IS DISTINCT FROM 'cancelled'
), sold AS (
  SELECT strftime(created_at, '%Y-%m') AS month_year, count(*) AS n, coalesce(sum(sale_price), 0) AS money, sum(unit_cost) AS cost
  FROM kept GROUP BY 1
), refunded AS (
  SELECT strftime(returned_at, '%Y-%m') AS month_year, count(*) AS n, coalesce(sum(sale_price), 0) AS money
  FROM kept WHERE returned_at IS NOT NULL GROUP BY 1
)
SELECT month_year, coalesce(s.n, 0) AS items, coalesce(s.money, 0) AS sales, coalesce(r.n, 0) AS returned_items,
       coalesce(r.money, 0) AS refunds, coalesce(s.money, 0) - coalesce(r.money, 0) AS net_sales,
       coalesce(s.cost, 0) AS cost, coalesce(s.money, 0) - coalesce(r.money, 0) - coalesce(s.cost, 0) AS profit
FROM sold s FULL JOIN refunded r USING (month_year)
