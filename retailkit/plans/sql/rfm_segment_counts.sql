SELECT b.segment, count(*) AS customers
FROM @rfm_scores a JOIN segment_codes b ON a.rfm_score = b.scores
GROUP BY b.segment
