WITH r AS (SELECT trans_num, arrived_at, src_file, row_id, {'amt': amt, 'category': category, 'cc_num': cc_num, 'is_fraud': is_fraud,
             'merch_lat': merch_lat, 'merch_long': merch_long, 'merchant_name': replace(merchant, 'fraud_', ''),
             'trans_date_trans_time': trans_date_trans_time, 'unix_time': unix_time} AS v
           FROM card_txn_staged WHERE merchant IS NOT NULL),
p AS (SELECT *, lag(v) OVER w AS b, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY trans_num ORDER BY arrived_at, src_file, row_id)),
c AS (SELECT *, CASE WHEN n = 1 THEN []::VARCHAR[] ELSE list_filter([
        CASE WHEN v.amt IS DISTINCT FROM b.amt THEN 'amt' END, CASE WHEN v.category IS DISTINCT FROM b.category THEN 'category' END,
        CASE WHEN v.cc_num IS DISTINCT FROM b.cc_num THEN 'cc_num' END, CASE WHEN v.is_fraud IS DISTINCT FROM b.is_fraud THEN 'is_fraud' END,
        CASE WHEN v.merch_lat IS DISTINCT FROM b.merch_lat THEN 'merch_lat' END, CASE WHEN v.merch_long IS DISTINCT FROM b.merch_long THEN 'merch_long' END,
        CASE WHEN v.merchant_name IS DISTINCT FROM b.merchant_name THEN 'merchant_name' END,
        CASE WHEN v.trans_date_trans_time IS DISTINCT FROM b.trans_date_trans_time THEN 'trans_date_trans_time' END,
        CASE WHEN v.unix_time IS DISTINCT FROM b.unix_time THEN 'unix_time' END], lambda x: x IS NOT NULL) END AS changed_columns FROM p)
SELECT trans_num, (row_number() OVER w)::INT AS version_no, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to, changed_columns,
       v.cc_num AS cc_num, v.merchant_name AS merchant_name, v.category AS category, v.trans_date_trans_time AS trans_date_trans_time,
       v.unix_time AS unix_time, v.amt AS amt, v.merch_lat AS merch_lat, v.merch_long AS merch_long, v.is_fraud AS is_fraud
FROM c WHERE n = 1 OR len(changed_columns) > 0 WINDOW w AS (PARTITION BY trans_num ORDER BY n)
