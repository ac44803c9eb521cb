WITH bought AS (
  SELECT p.* FROM rfm_purchases p JOIN rfm_customers c USING (customer_id)
), snapshots AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(order_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS taken
  FROM bought
), metrics AS (
  SELECT taken, customer_id, max(order_date) AS latest, count(DISTINCT order_id) AS f, sum(sales) AS m
  FROM snapshots JOIN bought ON order_date < taken GROUP BY ALL
), codes AS (
  SELECT taken, customer_id,
         concat(ntile(5) OVER (PARTITION BY taken ORDER BY latest, customer_id),
                ntile(5) OVER (PARTITION BY taken ORDER BY f, customer_id),
                ntile(5) OVER (PARTITION BY taken ORDER BY m NULLS LAST, customer_id)) AS scores
  FROM metrics
), named AS (
  SELECT taken, customer_id, segment,
         row_number() OVER (PARTITION BY customer_id ORDER BY taken)
           - row_number() OVER (PARTITION BY customer_id, segment ORDER BY taken) AS run
  FROM codes LEFT JOIN segment_codes USING (scores)
), runs AS (
  SELECT customer_id, segment, min(taken) AS valid_from FROM named GROUP BY customer_id, segment, run
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, segment
FROM runs
