WITH valid AS (SELECT trans_num, min(is_fraud) AS v FROM label_fixes GROUP BY trans_num
                HAVING count(*) = 1 AND min(is_fraud) IN (0, 1))
SELECT f.trans_num, cc_num, merchant_name, category, trans_date_trans_time, unix_time, amt, merch_lat, merch_long,
  coalesce(v, f.is_fraud)::TINYINT AS is_fraud
FROM f LEFT JOIN valid ON valid.trans_num = f.trans_num
