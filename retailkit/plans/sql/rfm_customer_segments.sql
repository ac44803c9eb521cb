SELECT * FROM @rfm_customer_segments
