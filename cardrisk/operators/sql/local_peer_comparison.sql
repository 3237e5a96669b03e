WITH home AS (
    SELECT cc_num, city, state FROM f WHERE cc_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num DESC) = 1
),
cards AS (
    SELECT cc_num, any_value(home.city) AS city, any_value(home.state) AS state,
           coalesce(sum(amt), 0)::DECIMAL(20,2) AS total_spend, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns
    FROM f JOIN home USING (cc_num) GROUP BY cc_num
)
SELECT a.cc_num, any_value(a.city) AS city, any_value(a.state) AS state, count(b.cc_num) AS peers,
       any_value(a.total_spend) AS total_spend, avg(b.total_spend) AS peer_avg_spend,
       any_value(a.fraud_txns) AS fraud_txns, coalesce(sum(b.fraud_txns), 0)::BIGINT AS peer_fraud_txns
FROM cards a LEFT JOIN cards b ON a.city = b.city AND a.state = b.state AND a.cc_num <> b.cc_num
GROUP BY a.cc_num
