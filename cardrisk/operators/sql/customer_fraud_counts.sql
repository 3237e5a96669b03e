WITH profile AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num
      ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num DESC) AS _p
    FROM f WHERE cc_num IS NOT NULL) WHERE _p = 1),
s AS (SELECT cc_num, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns FROM f WHERE cc_num IS NOT NULL GROUP BY 1)
SELECT s.cc_num, CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE "first" || ' ' || "last" END AS customer_name, fraud_txns FROM s JOIN profile p ON p.cc_num = s.cc_num
