SELECT trans_num, cc_num, amt, is_fraud, trans_date_trans_time FROM f
WHERE amt IS NOT NULL ORDER BY amt DESC, trans_num LIMIT 10
