SELECT DISTINCT cc_num,
  first_value(amt) OVER w AS first_txn_amt, last_value(amt) OVER w AS latest_txn_amt
FROM f WHERE cc_num IS NOT NULL
WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time NULLS FIRST, trans_num
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
