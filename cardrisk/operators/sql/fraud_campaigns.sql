SELECT * FROM (
WITH RECURSIVE x AS (SELECT trans_num, cc_num, merchant_name, trans_date_trans_time AS t, amt FROM f
                     WHERE is_fraud = 1 AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL),
l AS (SELECT a.trans_num AS a, b.trans_num AS b FROM x a JOIN x b ON (a.cc_num = b.cc_num OR a.merchant_name = b.merchant_name)
        AND b.t BETWEEN a.t - INTERVAL 72 HOUR AND a.t + INTERVAL 72 HOUR),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
c AS (SELECT a AS trans_num, min(b) AS campaign_id FROM r GROUP BY a)
SELECT campaign_id, count(*) AS fraud_txns, count(DISTINCT cc_num) AS cards, count(DISTINCT merchant_name) AS merchants,
       min(t) AS started_at, max(t) AS ended_at, coalesce(sum(amt), 0)::DECIMAL(20,2) AS fraud_loss
FROM x JOIN c USING (trans_num) GROUP BY campaign_id)
