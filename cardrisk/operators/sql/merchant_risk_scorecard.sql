WITH m AS (SELECT merchant_name, category, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns,
             coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS fraud_loss FROM f GROUP BY 1, 2),
c AS (SELECT category, sum(total_txns) AS cn, sum(fraud_txns) AS cf FROM m GROUP BY 1)
SELECT merchant_name, m.category, total_txns, fraud_txns,
  CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) AS fraud_rate_pct,
  fraud_loss, rank() OVER (ORDER BY fraud_txns DESC)::INTEGER AS fraud_rank, fraud_txns * cn > cf * total_txns AS above_category
FROM m JOIN c ON m.category IS NOT DISTINCT FROM c.category
