SELECT is_fraud, CASE WHEN is_fraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS txn_type,
  count(*)::BIGINT AS txns,
  CASE WHEN count(amt) > 0 THEN CAST(CAST(((2 * CAST(sum(amt) * 100 AS BIGINT) + count(amt)) // (2 * count(amt))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_amount,
  max(amt) AS max_amount, min(amt) AS min_amount
FROM f GROUP BY is_fraud
