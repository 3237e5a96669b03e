SELECT trans_num, cc_num, amt, is_fraud FROM f
WHERE amt * (SELECT count(amt) FROM f) > (SELECT sum(amt) FROM f)
