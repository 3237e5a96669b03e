WITH s AS (SELECT cc_num, sum(amt) AS s, count(amt) AS n FROM f WHERE cc_num IS NOT NULL GROUP BY 1)
SELECT trans_num, f.cc_num, amt, is_fraud FROM f JOIN s ON f.cc_num = s.cc_num
WHERE is_fraud = 1 AND amt * n > s
