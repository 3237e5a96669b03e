WITH s AS (SELECT cc_num, avg(amt::DOUBLE) AS m, stddev_samp(amt::DOUBLE) AS sd FROM f WHERE cc_num IS NOT NULL GROUP BY 1),
h AS (SELECT cc_num, date_trunc('hour', trans_date_trans_time) AS t FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3),
x AS (SELECT amt, coalesce(is_fraud = 1, false) AS fraud, coalesce(sd <> 0 AND (amt::DOUBLE - m) / sd > 3, false) AS o, h.t IS NOT NULL AS v, coalesce(amt >= 1000, false) AS l
      FROM f LEFT JOIN s ON f.cc_num = s.cc_num LEFT JOIN h ON f.cc_num = h.cc_num AND date_trunc('hour', f.trans_date_trans_time) = h.t),
r AS (SELECT 'amount_outlier' AS rule, o AS flag, * FROM x UNION ALL SELECT 'velocity_burst', v, * FROM x
      UNION ALL SELECT 'large_amount', l, * FROM x UNION ALL SELECT 'any_rule', o OR v OR l, * FROM x),
g AS (SELECT rule, count(*) FILTER (flag) AS alerts, count(*) FILTER (flag AND fraud) AS frauds_caught,
        count(*) FILTER (flag AND fraud AND o::INT + v::INT + l::INT = 1) AS sole_catches,
        coalesce(sum(amt) FILTER (flag AND fraud), 0)::DECIMAL(20,2) AS loss_caught, count(*) FILTER (fraud) AS frauds FROM r GROUP BY rule)
SELECT rule, alerts, frauds_caught, sole_catches, loss_caught,
       CASE WHEN alerts > 0 THEN ((200000 * frauds_caught + alerts) // (2 * alerts) * 0.001)::DECIMAL(10,3) END AS precision_pct,
       CASE WHEN frauds > 0 THEN ((200000 * frauds_caught + frauds) // (2 * frauds) * 0.001)::DECIMAL(10,3) END AS recall_pct
FROM g
