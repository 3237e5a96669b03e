WITH merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name, category NULLS FIRST)::INTEGER AS merchant_id,
         merchant_name, category
  FROM (SELECT DISTINCT replace(merchant, 'fraud_', '') AS merchant_name, category
        FROM card_txn_staged WHERE merchant IS NOT NULL)),
customers AS (SELECT DISTINCT cc_num, "first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob FROM card_txn_staged),
tx AS (SELECT s.trans_num, s.cc_num, m.merchant_id FROM card_txn_staged s
       JOIN merchants m ON m.merchant_name = replace(s.merchant, 'fraud_', '')),
checks AS (
  SELECT 'customers_pk' AS constraint_name,
         (SELECT count(*) FROM customers c WHERE cc_num IS NULL
            OR cc_num IN (SELECT cc_num FROM customers GROUP BY cc_num HAVING count(*) > 1))::BIGINT AS violations
  UNION ALL SELECT 'merchants_pk', (SELECT count(*) FROM merchants WHERE merchant_id IN
            (SELECT merchant_id FROM merchants GROUP BY 1 HAVING count(*) > 1))::BIGINT
  UNION ALL SELECT 'merchants_name_unique', (SELECT count(*) FROM merchants WHERE merchant_name IN
            (SELECT merchant_name FROM merchants GROUP BY 1 HAVING count(*) > 1))::BIGINT
  UNION ALL SELECT 'transactions_pk', (SELECT count(*) FROM tx WHERE trans_num IS NULL OR trans_num IN
            (SELECT trans_num FROM tx GROUP BY 1 HAVING count(*) > 1))::BIGINT
  UNION ALL SELECT 'transactions_card_fk', (SELECT count(*) FROM tx WHERE cc_num IS NOT NULL
            AND cc_num NOT IN (SELECT cc_num FROM customers WHERE cc_num IS NOT NULL))::BIGINT
  UNION ALL SELECT 'transactions_merchant_fk', (SELECT count(*) FROM tx WHERE merchant_id IS NOT NULL
            AND merchant_id NOT IN (SELECT merchant_id FROM merchants))::BIGINT
  UNION ALL SELECT 'customers_text_length', (SELECT count(*) FROM customers WHERE length("first") > 60
            OR length("last") > 60 OR length(city) > 60 OR length(street) > 120 OR length(job) > 120
            OR length(gender) > 1 OR length(state) > 5 OR length(zip) > 10)::BIGINT
  UNION ALL SELECT 'merchants_text_length', (SELECT count(*) FROM merchants WHERE length(merchant_name) > 120
            OR length(category) > 60)::BIGINT)
SELECT constraint_name, violations FROM checks
