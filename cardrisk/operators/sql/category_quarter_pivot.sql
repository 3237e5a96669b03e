SELECT category,
  coalesce(sum(CASE WHEN quarter(trans_date_trans_time) = 1 THEN is_fraud END), 0)::BIGINT AS q1_fraud,
  coalesce(sum(CASE WHEN quarter(trans_date_trans_time) = 2 THEN is_fraud END), 0)::BIGINT AS q2_fraud,
  coalesce(sum(CASE WHEN quarter(trans_date_trans_time) = 3 THEN is_fraud END), 0)::BIGINT AS q3_fraud,
  coalesce(sum(CASE WHEN quarter(trans_date_trans_time) = 4 THEN is_fraud END), 0)::BIGINT AS q4_fraud
FROM f GROUP BY category
