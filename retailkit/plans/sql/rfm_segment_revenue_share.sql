SELECT segment, customers, money,
       CAST(customers AS DOUBLE) / sum(customers) OVER () AS customer_share,
       CAST(money AS DOUBLE) / CAST(sum(money) OVER () AS DOUBLE) AS money_share
FROM (
  SELECT segment, count(*) AS customers, CAST(sum(m) AS DECIMAL(28,2)) AS money
  FROM @rfm_customer_segments GROUP BY segment
) t
