WITH purchases AS (
    SELECT cc_num, trans_date_trans_time AS bought, trans_num, is_fraud,
           row_number() OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num) AS n,
           min(trans_date_trans_time) OVER (PARTITION BY cc_num) AS first_txn_time
    FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
)
SELECT cc_num, first_txn_time, bought AS first_fraud_time, trans_num AS first_fraud_trans_num,
       datesub('minute', first_txn_time, bought) AS mins_to_fraud, n - 1 AS txns_before_fraud
FROM purchases WHERE is_fraud = 1
QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY n) = 1
