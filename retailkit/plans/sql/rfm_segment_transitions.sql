WITH before AS (
  SELECT s.customer_id, g.segment FROM (
  SELECT customer_id, CAST(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customer_id) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY f ASC NULLS LAST, customer_id) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY m ASC NULLS LAST, customer_id) AS VARCHAR) AS rfm_score
  FROM (
    SELECT a.customer_id, date_diff('day', max(b.order_date), DATE '2023-07-01') AS r,
           count(DISTINCT b.order_id) AS f, sum(b.sales) AS m
    FROM rfm_customers a JOIN rfm_purchases b ON a.customer_id = b.customer_id AND b.order_date < DATE '2023-07-01'
    GROUP BY a.customer_id
  )
) s LEFT JOIN segment_codes g ON s.rfm_score = g.scores
), after AS (
  SELECT s.customer_id, g.segment FROM (
  SELECT customer_id, CAST(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customer_id) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY f ASC NULLS LAST, customer_id) AS VARCHAR)
      || CAST(ntile(5) OVER (ORDER BY m ASC NULLS LAST, customer_id) AS VARCHAR) AS rfm_score
  FROM (
    SELECT a.customer_id, date_diff('day', max(b.order_date), DATE '2024-01-01') AS r,
           count(DISTINCT b.order_id) AS f, sum(b.sales) AS m
    FROM rfm_customers a JOIN rfm_purchases b ON a.customer_id = b.customer_id AND b.order_date < DATE '2024-01-01'
    GROUP BY a.customer_id
  )
) s LEFT JOIN segment_codes g ON s.rfm_score = g.scores
)
SELECT b.segment AS from_segment, a.segment AS to_segment, count(*) AS customers
FROM after a LEFT JOIN before b ON a.customer_id = b.customer_id
GROUP BY 1, 2
