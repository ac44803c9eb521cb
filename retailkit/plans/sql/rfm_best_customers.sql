SELECT customer_id, CAST(rfm_score AS BIGINT) AS numeric_score FROM (
  SELECT *, dense_rank() OVER (ORDER BY CAST(rfm_score AS BIGINT) DESC) AS rk FROM @rfm_scores
) WHERE rk = 1
