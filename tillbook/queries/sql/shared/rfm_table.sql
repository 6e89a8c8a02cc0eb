SELECT user_id, recency_days, frequency_90d, monetary_90d, loyalty_flag, r_score, f_score, m_score, segment,
    as_of_date
FROM $rfm
