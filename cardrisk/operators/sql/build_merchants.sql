WITH merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name, category NULLS FIRST)::INTEGER AS merchant_id,
         merchant_name, category
  FROM (SELECT DISTINCT replace(merchant, 'fraud_', '') AS merchant_name, category
        FROM card_txn_staged WHERE merchant IS NOT NULL))
SELECT merchant_id, merchant_name, category, count(*) OVER (PARTITION BY merchant_name)::BIGINT AS categories_for_name FROM merchants
