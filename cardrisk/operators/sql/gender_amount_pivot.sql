SELECT gender,
  count(*) FILTER (WHERE amt < 50)::BIGINT AS tier_under_50,
  count(*) FILTER (WHERE amt >= 50 AND amt < 200)::BIGINT AS tier_50_199,
  count(*) FILTER (WHERE amt >= 200)::BIGINT AS tier_200_plus,
  count(*)::BIGINT AS total
FROM f GROUP BY gender
