SELECT country, segment, count(*) AS customers,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM @rfm_customer_segments WHERE segment IS NOT NULL
GROUP BY country, segment
