SELECT cc_num, txns, total_spend, fraud_cnt, fraud_amt, CASE WHEN txns > 0 THEN CAST(CAST(((20000 * fraud_cnt + txns) // (2 * txns)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_txns_fraud
FROM (SELECT cc_num, count(*)::BIGINT AS txns, sum(amt)::DECIMAL(20,2) AS total_spend,
             coalesce(sum(is_fraud), 0)::BIGINT AS fraud_cnt,
             sum(CASE WHEN is_fraud = 1 THEN amt END)::DECIMAL(20,2) AS fraud_amt
      FROM f WHERE cc_num IS NOT NULL GROUP BY cc_num) WHERE fraud_cnt > 0
