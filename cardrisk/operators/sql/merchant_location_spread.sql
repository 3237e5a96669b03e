WITH medians AS (
  SELECT merchant_name, median(merch_lat::DOUBLE) AS median_lat, median(merch_long::DOUBLE) AS median_long
  FROM f WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL GROUP BY merchant_name),
placed AS (
  SELECT f.merchant_name, median_lat, median_long,
         CASE WHEN merch_lat IS NOT NULL AND merch_long IS NOT NULL THEN 6371 * acos(greatest(-1, least(1, cos(radians(median_lat)) * cos(radians(merch_lat::DOUBLE))
           * cos(radians(merch_long::DOUBLE) - radians(median_long))
           + sin(radians(median_lat)) * sin(radians(merch_lat::DOUBLE))))) END AS km
  FROM f LEFT JOIN medians USING (merchant_name))
SELECT merchant_name, count(*) AS txns, count(km) AS located_txns, max(median_lat) AS median_lat,
       max(median_long) AS median_long, round(avg(km), 2) AS avg_distance_km, round(max(km), 2) AS max_distance_km,
       count(*) FILTER (WHERE km > 100) AS far_txns
FROM placed GROUP BY merchant_name
