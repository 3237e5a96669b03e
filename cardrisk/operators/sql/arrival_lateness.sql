SELECT CAST(trans_date_trans_time AS DATE) AS txn_date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE l > 86400)::BIGINT AS late_1d, count(*) FILTER (WHERE l > 7 * 86400)::BIGINT AS late_7d,
  max(l) / 3600.0 AS max_late_hours
FROM (SELECT trans_date_trans_time, epoch(arrived_at) - epoch(trans_date_trans_time) AS l FROM card_txn_staged
      WHERE trans_date_trans_time IS NOT NULL) GROUP BY 1
