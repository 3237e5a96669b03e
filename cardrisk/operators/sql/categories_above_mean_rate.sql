WITH c AS (SELECT category, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns, 100.0 * coalesce(sum(is_fraud), 0) / count(*) AS r FROM f GROUP BY 1)
SELECT category, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM c WHERE r > (SELECT avg(r) FROM c)
