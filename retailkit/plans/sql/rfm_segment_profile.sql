SELECT segment, count(*) AS customers, avg(r) AS avg_r, avg(f) AS avg_f, CAST(avg(m) AS DOUBLE) AS avg_m
FROM @rfm_customer_segments WHERE segment IS NOT NULL
GROUP BY segment
