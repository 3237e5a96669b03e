SELECT cc_num, total_spend, ntile(10) OVER (ORDER BY total_spend DESC NULLS LAST, cc_num)::INTEGER AS spend_decile
FROM (SELECT cc_num, sum(amt)::DECIMAL(20,2) AS total_spend FROM f WHERE cc_num IS NOT NULL GROUP BY 1)
