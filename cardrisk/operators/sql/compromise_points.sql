WITH t AS (SELECT * FROM f WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL),
first AS (SELECT cc_num, min(trans_date_trans_time) AS fraud FROM t WHERE is_fraud = 1 GROUP BY cc_num),
counted AS (
  SELECT merchant_name, count(DISTINCT t.cc_num) AS cards,
         count(DISTINCT t.cc_num) FILTER (WHERE trans_date_trans_time < fraud
                                            AND trans_date_trans_time >= fraud - INTERVAL 720 HOUR) AS exposed_cards
  FROM t LEFT JOIN first USING (cc_num) GROUP BY merchant_name)
SELECT merchant_name, cards, exposed_cards,
       ((200000 * exposed_cards + cards) // (2 * cards) / 1000.0)::DECIMAL(10,3) AS exposed_pct FROM counted
