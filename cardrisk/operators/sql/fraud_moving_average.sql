SELECT txn_date, daily_fraud_cnt,
  CASE WHEN count(*) OVER w > 0 THEN CAST(CAST(((200 * sum(daily_fraud_cnt) OVER w + count(*) OVER w) // (2 * count(*) OVER w)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS moving_avg_7d
FROM (SELECT CAST(trans_date_trans_time AS DATE) AS txn_date, coalesce(sum(is_fraud), 0)::BIGINT AS daily_fraud_cnt
      FROM f WHERE trans_date_trans_time IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
