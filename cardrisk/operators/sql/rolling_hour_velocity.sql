WITH w AS (SELECT cc_num, trans_date_trans_time AS t,
  count(*) OVER (PARTITION BY cc_num ORDER BY epoch(trans_date_trans_time) RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS c
  FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL)
SELECT cc_num, max(c)::BIGINT AS max_txns_in_60m, min(t) FILTER (WHERE c = mc) AS first_window_end
FROM (SELECT *, max(c) OVER (PARTITION BY cc_num) AS mc FROM w) GROUP BY cc_num HAVING max(c) >= 3
