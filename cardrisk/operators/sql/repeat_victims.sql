WITH profile AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num
      ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num DESC) AS _p
    FROM f WHERE cc_num IS NOT NULL) WHERE _p = 1),
v AS (SELECT cc_num, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_incidents,
             sum(CASE WHEN is_fraud = 1 THEN amt END)::DECIMAL(20,2) AS total_fraud_loss
      FROM f WHERE cc_num IS NOT NULL GROUP BY cc_num)
SELECT v.cc_num, CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE "first" || ' ' || "last" END AS customer_name, fraud_incidents, total_fraud_loss
FROM v JOIN profile p ON p.cc_num = v.cc_num WHERE fraud_incidents > 1
