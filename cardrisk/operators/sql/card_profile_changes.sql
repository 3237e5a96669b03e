SELECT cc_num,
       row_number() OVER (PARTITION BY cc_num
                          ORDER BY first_seen_at NULLS LAST, first_trans_num NULLS LAST) AS profile_seq,
       first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob,
       first_seen_at, first_trans_num, purchases, profiles_for_card
FROM (SELECT cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob,
             trans_date_trans_time AS first_seen_at, trans_num AS first_trans_num, purchases,
             count(*) OVER (PARTITION BY cc_num) AS profiles_for_card
      FROM (SELECT *,
                   row_number() OVER (PARTITION BY cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob
                                      ORDER BY trans_date_trans_time NULLS LAST,
                                               trans_num NULLS LAST) AS _r,
                   count(*) OVER (PARTITION BY cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob) AS purchases
            FROM f WHERE cc_num IS NOT NULL)
      WHERE _r = 1)
WHERE profiles_for_card > 1
