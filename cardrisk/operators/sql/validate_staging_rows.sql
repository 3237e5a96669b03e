SELECT * FROM (SELECT DISTINCT src_file, row_id, trans_num, list_sort(list_filter([
  CASE WHEN is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1) THEN 'bad_label' END,
  CASE WHEN lat < -90 OR lat > 90 OR merch_lat < -90 OR merch_lat > 90 OR "long" < -180 OR "long" > 180
       OR merch_long < -180 OR merch_long > 180 THEN 'bad_position' END,
  CASE WHEN amt < 0 THEN 'negative_amt' END,
  CASE WHEN amt IS NULL THEN 'null_amt' END,
  CASE WHEN cc_num IS NULL THEN 'null_cc_num' END,
  CASE WHEN is_fraud IS NULL THEN 'null_label' END,
  CASE WHEN merchant IS NULL THEN 'null_merchant' END,
  CASE WHEN trans_date_trans_time IS NULL THEN 'null_time' END,
  CASE WHEN trans_num IS NULL THEN 'null_trans_num' END,
  CASE WHEN length(merchant) > 120 OR length(category) > 60 OR length("first") > 60 OR length("last") > 60
       OR length(gender) > 1 OR length(street) > 120 OR length(city) > 60 OR length(state) > 5 OR length(zip) > 10
       OR length(job) > 120 OR length(trans_num) > 64 THEN 'too_long' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM card_txn_staged) WHERE len(failed_rules) > 0
