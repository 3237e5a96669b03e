WITH profile AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num
      ORDER BY trans_date_trans_time DESC NULLS LAST, trans_num DESC) AS _p
    FROM f WHERE cc_num IS NOT NULL) WHERE _p = 1)
SELECT cc_num, CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE "first" || ' ' || "last" END AS full_name,
  CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE upper(left("first", 1) || left("last", 1)) END AS initials,
  length(CASE WHEN "first" IS NULL OR "last" IS NULL THEN NULL ELSE "first" || ' ' || "last" END)::INTEGER AS name_length
FROM profile
