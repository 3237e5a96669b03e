SELECT k AS key_columns, v::BIGINT AS distinct_values, (SELECT count(*) FROM f)::BIGINT AS total_rows FROM (
  SELECT 'cc_num' AS k, count(DISTINCT cc_num) AS v FROM f
  UNION ALL SELECT 'merchant_name', count(DISTINCT merchant_name) FROM f
  UNION ALL SELECT 'trans_date_trans_time', count(DISTINCT trans_date_trans_time) FROM f
  UNION ALL SELECT 'is_fraud', count(DISTINCT is_fraud) FROM f
  UNION ALL SELECT 'is_fraud,txn_month', count(DISTINCT (is_fraud, date_trunc('month', trans_date_trans_time)))
            FROM f WHERE is_fraud IS NOT NULL AND trans_date_trans_time IS NOT NULL)
