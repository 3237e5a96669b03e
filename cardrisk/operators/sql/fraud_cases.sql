SELECT trans_num, CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE "first" || ' ' || "last" END AS customer_name, merchant_name, category, amt, trans_date_trans_time
FROM f WHERE is_fraud = 1
