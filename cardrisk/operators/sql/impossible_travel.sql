WITH p AS (SELECT trans_num, cc_num, is_fraud, trans_date_trans_time AS t, lag(trans_num) OVER w AS prev_trans_num, lag(trans_date_trans_time) OVER w AS b,
             radians(merch_lat::DOUBLE) AS y, radians(merch_long::DOUBLE) AS x,
             radians((lag(merch_lat) OVER w)::DOUBLE) AS py, radians((lag(merch_long) OVER w)::DOUBLE) AS px
           FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
           WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num)),
d AS (SELECT *, 6371 * acos(greatest(-1, least(1, cos(py) * cos(y) * cos(x - px) + sin(py) * sin(y)))) AS km FROM p WHERE b IS NOT NULL)
SELECT trans_num, cc_num, prev_trans_num, round(km, 2) AS distance_km, datesub('minute', b, t) AS mins_between, is_fraud
FROM d WHERE km >= 1 AND km > 1000 * datesub('microsecond', b, t) / 3.6e9
