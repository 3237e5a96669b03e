WITH merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name, category NULLS FIRST)::INTEGER AS merchant_id,
         merchant_name, category
  FROM (SELECT DISTINCT replace(merchant, 'fraud_', '') AS merchant_name, category
        FROM card_txn_staged WHERE merchant IS NOT NULL))
SELECT 'stg_transactions' AS table_name, (SELECT count(*) FROM card_txn_staged)::BIGINT AS rows_loaded
UNION ALL SELECT 'Customers', (SELECT count(*) FROM (SELECT DISTINCT cc_num, "first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob FROM card_txn_staged))::BIGINT
UNION ALL SELECT 'Merchants', (SELECT count(*) FROM merchants)::BIGINT
UNION ALL SELECT 'Transactions', (SELECT count(*) FROM card_txn_staged s JOIN merchants m ON m.merchant_name = replace(s.merchant, 'fraud_', ''))::BIGINT
