WITH merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name, category NULLS FIRST)::INTEGER AS merchant_id,
         merchant_name, category
  FROM (SELECT DISTINCT replace(merchant, 'fraud_', '') AS merchant_name, category
        FROM card_txn_staged WHERE merchant IS NOT NULL))
SELECT merchant_id, merchant_name, 0::BIGINT AS txn_count FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_name = m.merchant_name AND f.category IS NOT DISTINCT FROM m.category)
