SELECT trans_num, cc_num, trans_date_trans_time, amt, prev_amt, (amt - prev_amt)::DECIMAL(11,2) AS amt_change
FROM (SELECT *, lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time NULLS FIRST, trans_num) AS prev_amt
      FROM f WHERE cc_num IS NOT NULL)
