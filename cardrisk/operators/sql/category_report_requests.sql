SELECT request_id, category, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct, fraud_loss
FROM (SELECT r.request_id, f.category, count(*)::BIGINT AS total_txns, coalesce(sum(f.is_fraud), 0)::BIGINT AS fraud_txns, coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0)::DECIMAL(20,2) AS fraud_loss
      FROM report_requests r JOIN f ON f.trans_date_trans_time >= CAST(r.start_date AS TIMESTAMP)
        AND f.trans_date_trans_time < CAST(r.end_date AS TIMESTAMP) + INTERVAL 1 DAY
      WHERE r.report = 'category_report' GROUP BY 1, 2)
