SELECT customer_id, CAST(rfm_score AS BIGINT) AS numeric_score,
       CAST(dense_rank() OVER (ORDER BY CAST(rfm_score AS BIGINT) DESC) AS INTEGER) AS rank
FROM @rfm_scores
