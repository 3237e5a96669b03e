WITH profile AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num
      ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num DESC) AS _p
    FROM f WHERE cc_num IS NOT NULL) WHERE _p = 1)
SELECT cc_num, trans_num, amt, trans_date_trans_time, 1 AS rn FROM profile
