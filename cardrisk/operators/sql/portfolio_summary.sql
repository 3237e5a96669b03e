SELECT total_txns, total_frauds,
  CASE WHEN total_txns > 0 THEN CAST(CAST(((2000000 * total_frauds + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END AS fraud_rate_pct
FROM (SELECT count(*)::BIGINT AS total_txns, sum(is_fraud)::BIGINT AS total_frauds FROM f)
