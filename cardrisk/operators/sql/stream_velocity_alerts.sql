SELECT cc_num, strftime(trans_date_trans_time, '%Y-%m-%d %H') AS txn_hour_bucket,
  count(*)::BIGINT AS txns_in_hour, coalesce(sum(is_fraud), 0)::BIGINT AS frauds_in_hour
FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
