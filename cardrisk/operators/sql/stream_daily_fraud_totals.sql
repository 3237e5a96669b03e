SELECT CAST(trans_date_trans_time AS DATE) AS txn_date, count(*)::BIGINT AS total_txns,
  coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns,
  coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS fraud_loss
FROM f WHERE trans_date_trans_time IS NOT NULL GROUP BY 1
