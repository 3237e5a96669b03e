SELECT is_fraud, CASE WHEN is_fraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS txn_type,
  count(*)::BIGINT AS txns, round(avg(d), 2) AS avg_distance_km, round(max(d), 2) AS max_distance_km
FROM (SELECT is_fraud, CASE WHEN lat IS NULL OR "long" IS NULL OR merch_lat IS NULL OR merch_long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0,
  cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians("long"))
  + sin(radians(lat)) * sin(radians(merch_lat))))) END AS d FROM f) GROUP BY is_fraud
