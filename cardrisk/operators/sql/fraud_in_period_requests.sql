SELECT r.request_id, count(f.trans_num)::BIGINT AS fraud_txns, sum(f.amt)::DECIMAL(20,2) AS fraud_amt
FROM report_requests r LEFT JOIN f ON f.is_fraud = 1
  AND f.trans_date_trans_time BETWEEN CAST(r.start_date AS TIMESTAMP) AND CAST(r.end_date AS TIMESTAMP)
WHERE r.report = 'fraud_in_period' AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL GROUP BY r.request_id
