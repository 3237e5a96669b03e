SELECT trans_num, cc_num, merchant_name, category, trans_date_trans_time, unix_time, amt, merch_lat, merch_long, is_fraud FROM f WHERE cc_num = (SELECT min(cc_num) FROM f)
