SELECT *, count(*) OVER (PARTITION BY cc_num)::BIGINT AS profiles_for_card
FROM (SELECT DISTINCT cc_num, "first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob FROM card_txn_staged)
