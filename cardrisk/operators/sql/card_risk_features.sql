WITH s AS (SELECT cc_num, avg(amt::DOUBLE) AS m, stddev_samp(amt::DOUBLE) AS sd FROM f WHERE cc_num IS NOT NULL GROUP BY 1),
o AS (SELECT f.cc_num, count(*) AS outlier_txns FROM f JOIN s ON f.cc_num = s.cc_num
      WHERE sd <> 0 AND (amt::DOUBLE - m) / sd > 3 GROUP BY 1),
b AS (SELECT cc_num, count(*) AS burst_hours FROM (
        SELECT cc_num, strftime(trans_date_trans_time, '%Y-%m-%d %H') AS h FROM f
        WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3) GROUP BY 1),
base AS (SELECT cc_num, count(*)::BIGINT AS txns, sum(amt)::DECIMAL(20,2) AS total_spend,
           coalesce(sum(is_fraud), 0)::BIGINT AS fraud_txns,
           avg(CASE WHEN lat IS NULL OR "long" IS NULL OR merch_lat IS NULL OR merch_long IS NULL THEN NULL ELSE
             6371 * acos(greatest(-1.0, least(1.0, cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians("long"))
             + sin(radians(lat)) * sin(radians(merch_lat))))) END) AS avg_distance_km
         FROM f WHERE cc_num IS NOT NULL GROUP BY 1)
SELECT base.cc_num, txns, total_spend, fraud_txns, coalesce(outlier_txns, 0)::BIGINT AS outlier_txns,
  coalesce(burst_hours, 0)::BIGINT AS burst_hours, avg_distance_km
FROM base LEFT JOIN o ON o.cc_num = base.cc_num LEFT JOIN b ON b.cc_num = base.cc_num
