WITH t AS (SELECT trans_num, cc_num, trans_date_trans_time AS at, amt, merchant FROM f
           WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL)
SELECT a.trans_num, a.cc_num, a.at AS trans_date_trans_time, count(b.at) AS prior_txns,
       count(b.at) FILTER (WHERE b.at >= a.at - INTERVAL 1 HOUR) AS prior_txns_1h,
       count(b.at) FILTER (WHERE b.at >= a.at - INTERVAL 24 HOUR) AS prior_txns_24h,
       sum(b.amt) FILTER (WHERE b.at >= a.at - INTERVAL 720 HOUR)::DOUBLE
         / count(b.amt) FILTER (WHERE b.at >= a.at - INTERVAL 720 HOUR) AS prior_avg_amt_30d,
       floor(epoch(a.at - max(b.at)) / 60)::BIGINT AS mins_since_last,
       count(b.at) FILTER (WHERE b.merchant = a.merchant) = 0 AS new_merchant
FROM t a LEFT JOIN t b ON a.cc_num = b.cc_num AND b.at < a.at
GROUP BY a.trans_num, a.cc_num, a.at
