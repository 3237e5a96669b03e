SELECT CASE day_no WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
  WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END AS weekday,
  day_no, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM (SELECT (dayofweek(trans_date_trans_time) + 1)::INTEGER AS day_no, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f GROUP BY 1)
