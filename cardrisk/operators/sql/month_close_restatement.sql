WITH months AS (
  SELECT DISTINCT date_trunc('month', trans_date_trans_time)::DATE AS m FROM card_txn_staged
  WHERE trans_date_trans_time IS NOT NULL),
instants AS (SELECT m, (m + INTERVAL 1 MONTH)::TIMESTAMP AS instant, 'closed' AS kind FROM months
             UNION ALL SELECT m, TIMESTAMP '9999-01-01', 'final' FROM months),
shown AS (
  SELECT i.kind, i.m, i.instant, s.trans_num, s.trans_date_trans_time, s.amt, s.is_fraud
  FROM instants i JOIN card_txn_staged s ON s.merchant IS NOT NULL AND s.arrived_at::TIMESTAMP < i.instant
  WHERE i.kind = 'closed'
  QUALIFY row_number() OVER (PARTITION BY i.m, s.trans_num ORDER BY arrived_at DESC, src_file DESC, row_id DESC) = 1
  UNION ALL
  SELECT 'final', date_trunc('month', trans_date_trans_time)::DATE, TIMESTAMP '9999-01-01', trans_num,
         trans_date_trans_time, amt, is_fraud FROM f),
own AS (SELECT * FROM shown WHERE date_trunc('month', trans_date_trans_time)::DATE = m),
labelled AS (
  SELECT o.kind, o.m, o.trans_num, o.amt,
         CASE WHEN count(x.fix_id) = 1 AND max(x.is_fraud) IN (0, 1) THEN max(x.is_fraud) ELSE o.is_fraud END AS label
  FROM own o LEFT JOIN label_fixes x ON x.trans_num = o.trans_num AND x.reviewed_at::TIMESTAMP < o.instant
  GROUP BY o.kind, o.m, o.trans_num, o.amt, o.is_fraud)
SELECT strftime(m, '%Y-%m') AS txn_month,
       count(*) FILTER (WHERE kind = 'closed') AS closed_txns,
       count(*) FILTER (WHERE kind = 'closed' AND label = 1) AS closed_fraud_txns,
       coalesce(sum(amt) FILTER (WHERE kind = 'closed' AND label = 1), 0)::DECIMAL(20,2) AS closed_fraud_loss,
       count(*) FILTER (WHERE kind = 'final') AS final_txns,
       count(*) FILTER (WHERE kind = 'final' AND label = 1) AS final_fraud_txns,
       coalesce(sum(amt) FILTER (WHERE kind = 'final' AND label = 1), 0)::DECIMAL(20,2) AS final_fraud_loss
FROM labelled GROUP BY m
