SELECT * FROM @rfm_metrics
