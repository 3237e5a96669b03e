SELECT trans_num, cc_num, merchant_name, category, trans_date_trans_time, unix_time, amt, merch_lat, merch_long, is_fraud, CAST(trans_date_trans_time AS DATE) AS txn_date,
  CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS txn_month FROM f
