WITH merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name, category NULLS FIRST)::INTEGER AS merchant_id,
         merchant_name, category
  FROM (SELECT DISTINCT replace(merchant, 'fraud_', '') AS merchant_name, category
        FROM card_txn_staged WHERE merchant IS NOT NULL))
SELECT s.trans_num, s.cc_num, m.merchant_id, s.trans_date_trans_time, s.unix_time, s.amt, s.merch_lat, s.merch_long, s.is_fraud
FROM card_txn_staged s JOIN merchants m ON m.merchant_name = replace(s.merchant, 'fraud_', '')
