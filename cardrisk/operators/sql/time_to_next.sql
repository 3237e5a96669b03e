SELECT trans_num, cc_num, trans_date_trans_time, nxt AS next_txn_time,
  date_sub('minute', trans_date_trans_time, nxt)::BIGINT AS mins_to_next
FROM (SELECT *, lead(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time NULLS FIRST, trans_num) AS nxt
      FROM f WHERE cc_num IS NOT NULL)
