SELECT trans_num, sum(c)::BIGINT AS staged_rows, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflict
FROM (SELECT trans_num, count(*) AS c FROM card_txn_staged GROUP BY row_id, trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud, src_file, arrived_at) GROUP BY trans_num
