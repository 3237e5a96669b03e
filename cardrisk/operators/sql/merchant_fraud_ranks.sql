SELECT merchant_name, category, fraud_count,
  rank() OVER (ORDER BY fraud_count DESC)::INTEGER AS rnk, dense_rank() OVER (ORDER BY fraud_count DESC)::INTEGER AS dense_rnk
FROM (SELECT merchant_name, category, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count FROM f GROUP BY 1, 2)
