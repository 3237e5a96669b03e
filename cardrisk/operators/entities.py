"""Per-card and per-merchant listings: profiles, spenders, victims, ranks.

A card's profile (name, address, job) is the one on its latest purchase:
latest ``trans_date_trans_time`` (NULL last), then greatest ``trans_num``.
It is taken with ``max(struct(time, trans_num, ...))`` inside the per-card
aggregate, so a card's rows are combined map-side before the shuffle and a
hot card never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import customer_name, fraud_loss, fraud_sum, half_up_ratio
from cardrisk.operators.ranking import global_row_number, ntile_of, rank_by_value

TS = "trans_date_trans_time"
PROFILE_COLUMNS = ["first", "last", "gender", "street", "city", "state", "zip",
                   "lat", "long", "city_pop", "job", "dob"]


def latest_of(*cols: str) -> Column:
    """Aggregate: the given columns of the group's latest row, as a struct."""
    return F.max(F.struct(F.col(TS).alias("_t"), F.col("trans_num").alias("_k"),
                          *[F.col(c) for c in cols]))


def first_of(*cols: str) -> Column:
    """Aggregate: the given columns of the group's earliest row (NULL times first)."""
    return F.min(F.struct(F.col(TS).alias("_t"), F.col("trans_num").alias("_k"),
                          *[F.col(c) for c in cols]))


def card_profiles(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """One row per non-null card: its latest profile columns plus ``extra_aggs``."""
    agg = (facts.where(F.col("cc_num").isNotNull())
           .groupBy("cc_num").agg(latest_of(*PROFILE_COLUMNS).alias("_p"), *extra_aggs))
    return agg.select("cc_num", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS],
                      *[c for c in agg.columns if c not in ("cc_num", "_p")])


def card_profile_changes(facts: DataFrame) -> DataFrame:
    """Cards seen with more than one holder profile, one row per (card, profile).

    A profile is the full set of ``PROFILE_COLUMNS`` (NULLs equal to each
    other).  Each row gives the purchase at which the profile first appears
    (earliest ``trans_date_trans_time``, NULL last, then lowest
    ``trans_num``), its purchase count, and ``profile_seq`` numbering the
    card's profiles by first appearance.  The (card, profile) aggregate runs
    map-side first, so a hot card is reduced to one row per profile before
    the per-card window.
    """
    first_purchase = F.struct(F.col(TS).isNull().alias("_tn"), F.col(TS).alias("_t"),
                              F.col("trans_num").isNull().alias("_kn"),
                              F.col("trans_num").alias("_k"))
    profiles = (facts.where(F.col("cc_num").isNotNull())
                .groupBy("cc_num", *PROFILE_COLUMNS)
                .agg(F.min(first_purchase).alias("_first"),
                     F.count(F.lit(1)).alias("purchases")))
    per_card = Window.partitionBy("cc_num")
    return (profiles.withColumn("profiles_for_card", F.count(F.lit(1)).over(per_card))
            .where(F.col("profiles_for_card") > 1)
            .select("cc_num", F.row_number().over(per_card.orderBy("_first")).alias("profile_seq"),
                    *PROFILE_COLUMNS, F.col("_first._t").alias("first_seen_at"),
                    F.col("_first._k").alias("first_trans_num"), "purchases",
                    "profiles_for_card"))


def largest_transactions(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest amounts (ties by ``trans_num``): a top-k, not a full sort."""
    return (facts.where(F.col("amt").isNotNull())
            .orderBy(F.col("amt").desc(), F.col("trans_num").asc())
            .limit(k)
            .select("trans_num", "cc_num", "amt", "is_fraud", TS))


def fraud_cases(facts: DataFrame) -> DataFrame:
    """Every fraud row with holder name, merchant name and category."""
    return facts.where(F.col("is_fraud") == 1).select(
        "trans_num", customer_name().alias("customer_name"), "merchant_name",
        "category", "amt", TS)


def idle_merchants(merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """Merchants whose (name, category) pair occurs in no fact row."""
    used = facts.select("merchant_name", "category").distinct()
    cond = (merchants["merchant_name"] == used["merchant_name"]) & \
        merchants["category"].eqNullSafe(used["category"])
    return (merchants.join(used, cond, "left_anti")
            .select("merchant_id", "merchant_name", F.lit(0).cast("long").alias("txn_count")))


def orphan_transactions(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot be tied to a merchant (NULL merchant)."""
    return staged.agg(F.count_if(F.col("merchant").isNull()).alias("txns_without_merchant"))


def local_peer_comparison(facts: DataFrame) -> DataFrame:
    """Spend and fraud of every card beside those of the other cards in its city and state.

    A place is summed up once and each card subtracts itself, so the work
    grows with the number of cards, not of pairs.  Cards without a city or
    state have no peers.
    """
    place = ["city", "state"]
    totals = facts.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"),
        fraud_sum().alias("fraud_txns"))
    cards = card_profiles(facts).select("cc_num", *place).join(totals, "cc_num")
    places = (cards.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy(*place)
              .agg(F.count(F.lit(1)).alias("_cards"), F.sum("total_spend").alias("_spend"),
                   F.sum("fraud_txns").alias("_fraud")))
    peers = F.coalesce(F.col("_cards") - 1, F.lit(0))
    others = (F.col("_spend") - F.col("total_spend")).cast("double")
    return cards.join(places, place, "left").select(
        "cc_num", *place, peers.cast("long").alias("peers"), "total_spend",
        F.when(peers > 0, others / peers).alias("peer_avg_spend"),
        F.col("fraud_txns").cast("long").alias("fraud_txns"),
        F.coalesce(F.col("_fraud") - F.col("fraud_txns"), F.lit(0)).cast("long").alias("peer_fraud_txns"))


def card_first_fraud_lag(facts: DataFrame) -> DataFrame:
    """Time and purchases from each defrauded card's first purchase to its first fraud.

    Both ends come from partial aggregates; the purchases before the fraud are
    counted after joining it back, so a busy card is never sorted in one task.
    """
    at = F.struct(F.col("trans_date_trans_time").alias("time"), "trans_num")
    rows = facts.where(F.col("cc_num").isNotNull() & F.col("trans_date_trans_time").isNotNull()).select(
        "cc_num", at.alias("at"), "is_fraud")
    first = (rows.groupBy("cc_num").agg(F.min("at").alias("_first"),
                                        F.min(F.when(F.col("is_fraud") == 1, F.col("at"))).alias("_fraud"))
             .where(F.col("_fraud").isNotNull()))
    before = (rows.join(first, "cc_num").groupBy("cc_num", "_first", "_fraud")
              .agg(F.count_if(F.col("at") < F.col("_fraud")).alias("txns_before_fraud")))
    return before.select(
        "cc_num", F.col("_first.time").alias("first_txn_time"), F.col("_fraud.time").alias("first_fraud_time"),
        F.col("_fraud.trans_num").alias("first_fraud_trans_num"),
        F.timestamp_diff("MINUTE", F.col("_first.time"), F.col("_fraud.time")).alias("mins_to_fraud"),
        "txns_before_fraud")


def customer_directory(facts: DataFrame) -> DataFrame:
    """Full name as stored, upper-case initials and name length per card."""
    p = card_profiles(facts)
    full = customer_name()
    initials = F.upper(F.concat(F.left(F.col("first"), F.lit(1)), F.left(F.col("last"), F.lit(1))))
    return p.select("cc_num", full.alias("full_name"), initials.alias("initials"),
                    F.char_length(full).cast("int").alias("name_length"))


def customer_jobs(facts: DataFrame) -> DataFrame:
    """Trimmed occupation per card, 'Not Provided' when missing or blank."""
    p = card_profiles(facts)
    job = F.coalesce(F.nullif(F.trim(F.col("job")), F.lit("")), F.lit("Not Provided"))
    return p.select("cc_num", customer_name().alias("customer_name"), job.alias("job_clean"))


def customer_fraud_counts(facts: DataFrame) -> DataFrame:
    """Fraud count per card, 0 for cards without fraud."""
    p = card_profiles(facts, fraud_sum().alias("fraud_txns"))
    return p.select("cc_num", customer_name().alias("customer_name"), "fraud_txns")


def top_spenders(facts: DataFrame, more_than: int = 50000) -> DataFrame:
    """Cards whose total spend exceeds ``more_than``; namesakes stay apart."""
    p = card_profiles(facts, F.sum("amt").alias("total_spend"), F.count(F.lit(1)).alias("txn_count"))
    return (p.where(F.col("total_spend") > more_than)
            .select("cc_num", customer_name().alias("customer_name"),
                    F.col("total_spend").cast("decimal(20,2)").alias("total_spend"), "txn_count"))


def repeat_victims(facts: DataFrame, more_than: int = 1) -> DataFrame:
    """Cards with more than ``more_than`` fraud rows, and their fraud loss."""
    p = card_profiles(facts, F.count_if(F.col("is_fraud") == 1).alias("fraud_incidents"),
                      F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))).alias("total_fraud_loss"))
    return (p.where(F.col("fraud_incidents") > more_than)
            .select("cc_num", customer_name().alias("customer_name"), "fraud_incidents",
                    F.col("total_fraud_loss").cast("decimal(20,2)").alias("total_fraud_loss")))


def customer_risk_profile(facts: DataFrame) -> DataFrame:
    """Volume, spend and fraud of every card with at least one fraud (one aggregate)."""
    agg = (facts.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").cast("decimal(20,2)").alias("total_spend"),
        fraud_sum().alias("fraud_cnt"),
        F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))).cast("decimal(20,2)").alias("fraud_amt")))
    return (agg.where(F.col("fraud_cnt") > 0)
            .withColumn("pct_txns_fraud", half_up_ratio(F.col("fraud_cnt"), F.col("txns"), 2)))


def high_risk_customers(facts: DataFrame) -> DataFrame:
    """Cards with any fraud: profile name and state, volume, fraud count, loss."""
    p = card_profiles(facts, F.count(F.lit(1)).alias("total_txns"), fraud_sum().alias("fraud_txns"),
                      F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))).alias("fraud_loss"))
    return (p.where(F.col("fraud_txns") > 0)
            .select("cc_num", customer_name().alias("customer_name"), "state", "total_txns",
                    "fraud_txns", F.col("fraud_loss").cast("decimal(20,2)").alias("fraud_loss")))


def latest_transaction(facts: DataFrame) -> DataFrame:
    """Each card's newest row (NULL times last, ties by greatest ``trans_num``)."""
    agg = (facts.where(F.col("cc_num").isNotNull()).groupBy("cc_num")
           .agg(latest_of("amt").alias("_r")))
    return agg.select("cc_num", F.col("_r._k").alias("trans_num"), F.col("_r.amt").alias("amt"),
                      F.col("_r._t").alias(TS), F.lit(1).alias("rn"))


def first_and_latest_amount(facts: DataFrame) -> DataFrame:
    """Amounts of each card's first and last row (NULL times first, then ``trans_num``).

    In struct ordering a NULL field sorts below any value, so ``min`` of
    (time, trans_num) is the first row and ``max`` the last.
    """
    agg = (facts.where(F.col("cc_num").isNotNull()).groupBy("cc_num")
           .agg(first_of("amt").alias("_f"), latest_of("amt").alias("_l")))
    return agg.select("cc_num", F.col("_f.amt").alias("first_txn_amt"),
                      F.col("_l.amt").alias("latest_txn_amt"))


def merchant_fraud_ranks(facts: DataFrame) -> DataFrame:
    """RANK and DENSE_RANK of merchants by fraud count, via the count histogram."""
    merchants = facts.groupBy("merchant_name", "category").agg(fraud_sum().alias("fraud_count"))
    ranked = rank_by_value(merchants, "fraud_count")
    return ranked.select("merchant_name", "category", "fraud_count", "rnk", "dense_rnk")


def spend_deciles(facts: DataFrame, buckets: int = 10) -> DataFrame:
    """NTILE of cards by total spend (descending, NULL last, then card).

    Cards are numbered by a distributed sort (``global_row_number``) rather
    than an unpartitioned window, then cut into buckets arithmetically.
    """
    cards = (facts.where(F.col("cc_num").isNotNull()).groupBy("cc_num")
             .agg(F.sum("amt").cast("decimal(20,2)").alias("total_spend")))
    numbered = global_row_number(cards, [F.col("total_spend").desc_nulls_last(),
                                         F.col("cc_num").asc()], "_pos", total_name="_total")
    return numbered.select("cc_num", "total_spend",
                           ntile_of(F.col("_pos"), F.col("_total"), buckets).alias("spend_decile"))


def approx_spend_deciles(facts: DataFrame, buckets: int = 10, accuracy: int = 10000) -> DataFrame:
    """Spend buckets from estimated boundaries, without a global sort.

    ``percentile_approx`` estimates spends that cut the cards into fine steps.
    The cards above each step are then counted exactly, and a card's bucket
    follows from the count at its step, which is exact wherever a step holds
    one spend only.  Bucket 1 spends most.
    """
    cards = (facts.where(F.col("cc_num").isNotNull() & F.col("amt").isNotNull())
             .groupBy("cc_num").agg(F.sum("amt").cast("decimal(20,2)").alias("total_spend")))
    fractions = [i / 500 for i in range(501)]
    bounds = cards.agg(F.percentile_approx("total_spend", fractions, accuracy)).first()[0]
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<decimal(20,2)>")
    # The step of a card: boundaries that its spend reaches.
    stepped = cards.withColumn("_step", F.size(F.filter(bounds, lambda b: b <= F.col("total_spend"))))
    sizes = stepped.groupBy("_step").agg(F.count(F.lit(1)).alias("_cards"))
    # At most 502 rows.
    above = F.sum("_cards").over(Window.orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_cards").over(Window.partitionBy())
    ranks = sizes.select("_step", F.coalesce(above, F.lit(0)).alias("_above"), total.alias("_total"))
    decile = F.floor(F.lit(buckets) * F.col("_above") / F.col("_total")) + 1
    return stepped.join(F.broadcast(ranks), "_step").select(
        "cc_num", "total_spend", F.least(decile, F.lit(buckets)).cast("int").alias("spend_decile"))
