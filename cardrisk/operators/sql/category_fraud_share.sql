SELECT category, fraud_txns, CASE WHEN (SELECT coalesce(sum(is_fraud), 0) FROM f) > 0 THEN CAST(CAST(((20000 * fraud_txns + (SELECT coalesce(sum(is_fraud), 0) FROM f)) // (2 * (SELECT coalesce(sum(is_fraud), 0) FROM f))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_of_all_fraud
FROM (SELECT category, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f GROUP BY 1)
