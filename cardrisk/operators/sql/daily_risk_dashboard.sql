WITH span AS (SELECT min(CAST(trans_date_trans_time AS DATE)) AS lo, max(CAST(trans_date_trans_time AS DATE)) AS hi FROM f),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span WHERE lo IS NOT NULL),
daily AS (SELECT CAST(trans_date_trans_time AS DATE) AS d, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns, coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS fraud_loss FROM f GROUP BY 1),
x AS (SELECT calendar_date, coalesce(total_txns, 0)::BIGINT AS total_txns, coalesce(fraud_txns, 0)::BIGINT AS fraud_txns,
             coalesce(fraud_loss, 0)::DECIMAL(20,2) AS fraud_loss FROM days LEFT JOIN daily ON d = calendar_date)
SELECT *, sum(fraud_loss) OVER (ORDER BY calendar_date ROWS UNBOUNDED PRECEDING)::DECIMAL(30,2) AS cumulative_loss,
  avg(fraud_txns::DOUBLE) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS fraud_avg_7d FROM x
