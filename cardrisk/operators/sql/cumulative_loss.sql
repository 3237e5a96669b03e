SELECT txn_date, daily_fraud_amt,
  sum(daily_fraud_amt) OVER (ORDER BY txn_date ROWS UNBOUNDED PRECEDING)::DECIMAL(30,2) AS cumulative_fraud_amt
FROM (SELECT CAST(trans_date_trans_time AS DATE) AS txn_date, coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS daily_fraud_amt
      FROM f WHERE trans_date_trans_time IS NOT NULL GROUP BY 1)
