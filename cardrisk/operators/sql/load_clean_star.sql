WITH valid AS (
  SELECT * FROM card_txn_staged
  WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL AND merchant IS NOT NULL
    AND amt >= 0 AND is_fraud IN (0, 1)
    AND coalesce(greatest(length(merchant) - 120, length(category) - 60, length("first") - 60, length("last") - 60,
                          length(gender) - 1, length(street) - 120, length(city) - 60, length(state) - 5,
                          length(zip) - 10, length(job) - 120, length(trans_num) - 64), 0) <= 0
    AND coalesce(greatest(abs(lat), abs(merch_lat)), 0) <= 90 AND coalesce(greatest(abs("long"), abs(merch_long)), 0) <= 180),
facts AS (
  SELECT *, replace(merchant, 'fraud_', '') AS merchant_name FROM valid
  QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_id DESC) = 1),
customers AS (
  SELECT cc_num, "first", "last", street, city, state, job, dob FROM facts
  QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time DESC, trans_num DESC) = 1),
categories AS (
  SELECT merchant_name, category FROM (
    SELECT merchant_name, category, count(*) AS n FROM facts GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY merchant_name ORDER BY category IS NULL, n DESC, category) = 1),
merchants AS (
  SELECT row_number() OVER (ORDER BY merchant_name)::INTEGER AS merchant_id, merchant_name, category FROM categories)
SELECT f.trans_num, f.cc_num, f.trans_date_trans_time, f.amt, f.is_fraud, m.merchant_id, m.merchant_name, m.category,
       c."first", c."last", c.street, c.city, c.state, c.job, c.dob
FROM facts f JOIN merchants m USING (merchant_name) JOIN customers c USING (cc_num)
