SELECT txn_date, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct, fraud_loss
FROM (SELECT CAST(trans_date_trans_time AS DATE) AS txn_date, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns, coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS fraud_loss FROM f GROUP BY 1)
