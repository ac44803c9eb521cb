SELECT s.customer_id, c.customer_name, c.country, s.r, s.f, s.m, s.r_score, s.f_score, s.m_score, s.rfm_score, g.segment
FROM @rfm_scores s
JOIN rfm_customers c ON s.customer_id = c.customer_id
LEFT JOIN segment_codes g ON s.rfm_score = g.scores
