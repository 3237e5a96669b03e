SELECT r.request_id,
  (SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0) END FROM f WHERE f.category = r.category)::DECIMAL(14,2) AS total_loss
FROM report_requests r WHERE r.report = 'category_loss'
