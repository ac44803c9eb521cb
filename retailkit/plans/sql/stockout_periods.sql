-- A unit's leaving begins a period if no other unit of its product is in stock then; the next arrival ends it.
WITH u AS (SELECT product_id, created_at AS a, coalesce(sold_at, TIMESTAMP '9999-12-31') AS b FROM stock_units
           WHERE sold_at IS NULL OR sold_at > created_at),
ends AS (SELECT DISTINCT product_id, b FROM u WHERE b < TIMESTAMP '9999-12-31'),
gaps AS (
  SELECT product_id, b AS out_from, (SELECT min(n.a) FROM u n WHERE n.product_id = e.product_id AND n.a > e.b) AS back_at
  FROM ends e WHERE NOT EXISTS (SELECT 1 FROM u o WHERE o.product_id = e.product_id AND o.a <= e.b AND o.b > e.b)
)
SELECT product_id, out_from, back_at, (epoch_us(back_at) - epoch_us(out_from)) / 86400000000 AS days_out FROM gaps
