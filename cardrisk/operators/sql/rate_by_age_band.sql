SELECT age_band, total_txns, fraud_txns, CASE WHEN total_txns > 0 THEN CAST(CAST(((200000 * fraud_txns + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3)) END AS fraud_rate_pct
FROM (SELECT CASE WHEN (year(trans_date_trans_time) - year(dob)
   - CASE WHEN month(trans_date_trans_time) * 100 + day(trans_date_trans_time) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END) < 30 THEN '1) Under 30' WHEN (year(trans_date_trans_time) - year(dob)
   - CASE WHEN month(trans_date_trans_time) * 100 + day(trans_date_trans_time) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END) < 45 THEN '2) 30-44'
  WHEN (year(trans_date_trans_time) - year(dob)
   - CASE WHEN month(trans_date_trans_time) * 100 + day(trans_date_trans_time) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END) < 60 THEN '3) 45-59' ELSE '4) 60+' END AS age_band, count(*)::BIGINT AS total_txns, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f GROUP BY 1)
