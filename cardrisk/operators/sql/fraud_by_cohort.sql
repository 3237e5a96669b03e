WITH c AS (SELECT cc_num, strftime(min(trans_date_trans_time), '%Y-%m') AS cohort_month,
  count(*) AS n, coalesce(sum(is_fraud), 0) AS fr FROM f WHERE cc_num IS NOT NULL GROUP BY cc_num)
SELECT cohort_month, count(*)::BIGINT AS cohort_size, sum(fr)::BIGINT AS fraud_txns, CASE WHEN sum(n) > 0 THEN CAST(CAST(((200000 * sum(fr) + sum(n)) // (2 * sum(n))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM c GROUP BY cohort_month
