SELECT customer_id, r_score, f_score, m_score, rfm_score FROM @rfm_scores
