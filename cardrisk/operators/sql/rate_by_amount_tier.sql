SELECT amount_tier, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM (SELECT CASE WHEN amt < 10 THEN '1) < $10' WHEN amt < 50 THEN '2) $10-49'
  WHEN amt < 200 THEN '3) $50-199' WHEN amt < 1000 THEN '4) $200-999' ELSE '5) $1000+' END AS amount_tier, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f GROUP BY 1)
