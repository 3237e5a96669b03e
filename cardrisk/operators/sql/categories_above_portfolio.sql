WITH c AS (SELECT category, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM (SELECT category AS category, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f GROUP BY 1))
SELECT category, fraud_rate_pct FROM c
WHERE fraud_rate_pct * (SELECT count(*) FROM f) > 100 * (SELECT coalesce(sum(is_fraud), 0) FROM f)
