WITH span AS (SELECT min(CAST(trans_date_trans_time AS DATE)) AS lo, max(CAST(trans_date_trans_time AS DATE)) AS hi FROM f),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM span WHERE lo IS NOT NULL
         UNION ALL SELECT NULL FROM span WHERE lo IS NULL),
daily AS (SELECT CAST(trans_date_trans_time AS DATE) AS d, coalesce(sum(is_fraud), 0) AS n FROM f GROUP BY 1)
SELECT calendar_date, coalesce(n, 0)::BIGINT AS fraud_cnt FROM days LEFT JOIN daily ON d = calendar_date
