WITH frauds AS (
  SELECT cc_num, trans_num, trans_date_trans_time AS seen, coalesce(amt, 0) AS amt,
         lag(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num) AS earlier
  FROM f WHERE is_fraud = 1 AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN seen - earlier <= INTERVAL 24 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY cc_num ORDER BY seen, trans_num ROWS UNBOUNDED PRECEDING)::INTEGER AS episode_no
  FROM frauds)
SELECT cc_num, episode_no, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS fraud_txns,
       sum(amt)::DECIMAL(20,2) AS fraud_loss,
       (sum(amt) - arg_min(amt, (seen, trans_num)))::DECIMAL(20,2) AS loss_after_first
FROM numbered GROUP BY cc_num, episode_no
