"""Star schema built from staging: customers, merchants, facts, and their checks.

Dimensions are the distinct rows found in staging.  A card seen with two
profiles, or a merchant name under two categories, breaks a key; the
builders keep every variant and count them (``profiles_for_card``,
``categories_for_name``) so the check step can report the conflict instead
of a winner being picked silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.entities import card_profiles
from cardrisk.operators.ranking import global_row_number
from cardrisk.sources.staging import LAYOUT_COLUMNS, clean_merchant_name

CUSTOMER_COLUMNS = ["cc_num", "first", "last", "gender", "street", "city", "state", "zip",
                    "lat", "long", "city_pop", "job", "dob"]
MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "category"]
TRANSACTION_COLUMNS = ["trans_num", "cc_num", "merchant_id", "trans_date_trans_time", "unix_time",
                       "amt", "merch_lat", "merch_long", "is_fraud"]

# Character limits of the modelled tables' text columns.
CUSTOMER_TEXT_LIMITS = {"first": 60, "last": 60, "city": 60, "street": 120, "job": 120,
                        "gender": 1, "state": 5, "zip": 10}
MERCHANT_TEXT_LIMITS = {"merchant_name": 120, "category": 60}
# Character limits checked on staged rows.
STAGED_TEXT_LIMITS = {"merchant": 120, "category": 60, "first": 60, "last": 60, "gender": 1,
                      "street": 120, "city": 60, "state": 5, "zip": 10, "job": 120,
                      "trans_num": 64}


def build_customers(staged: DataFrame) -> DataFrame:
    """Distinct 13-column profiles, with the number of profiles sharing the card."""
    profiles = staged.select(*CUSTOMER_COLUMNS).distinct()
    per_card = Window.partitionBy("cc_num")
    return profiles.withColumn("profiles_for_card", F.count(F.lit(1)).over(per_card))


def build_merchants(staged: DataFrame) -> DataFrame:
    """Distinct (cleaned name, category) pairs numbered from 1 by name, then category.

    Text compares by code point; NULL categories sort first.  Numbering uses
    a distributed sort, not a single-partition window.
    """
    pairs = (staged.where(F.col("merchant").isNotNull())
             .select(clean_merchant_name(F.col("merchant")).alias("merchant_name"), "category")
             .distinct())
    numbered = global_row_number(pairs, [F.col("merchant_name").asc(),
                                         F.col("category").asc_nulls_first()], "_pos")
    per_name = Window.partitionBy("merchant_name")
    return numbered.select((F.col("_pos") + 1).cast("int").alias("merchant_id"),
                           "merchant_name", "category",
                           F.count(F.lit(1)).over(per_name).alias("categories_for_name"))


def build_transactions(staged: DataFrame, merchants: DataFrame) -> DataFrame:
    """Staged rows (repeats kept) joined to every merchant row of their cleaned name."""
    rows = (staged.where(F.col("merchant").isNotNull())
            .withColumn("_name", clean_merchant_name(F.col("merchant"))))
    m = merchants.select(F.col("merchant_id"), F.col("merchant_name").alias("_name"))
    return rows.join(m, "_name").select(*TRANSACTION_COLUMNS)


def _too_long(limits: dict[str, int]) -> Column:
    return F.greatest(*[F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                        for c, n in limits.items()])


def _shared_key_rows(df: DataFrame, key: str) -> Column:
    """Aggregate: rows whose ``key`` is NULL or appears on more than one row."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))),
                                  F.lit(0)).cast("long").alias("violations"))


def check_constraints(customers: DataFrame, merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Violation counts of the eight key and length constraints (always eight rows)."""
    def named(name: str, one_row: DataFrame) -> DataFrame:
        return one_row.select(F.lit(name).alias("constraint_name"),
                              F.col("violations").cast("long").alias("violations"))

    cust_keys = customers.select("cc_num").distinct()
    merch_keys = merchants.select("merchant_id").distinct()
    checks = [
        named("customers_pk", _shared_key_rows(customers, "cc_num")),
        named("merchants_pk", _shared_key_rows(merchants, "merchant_id")),
        named("merchants_name_unique", merchants.groupBy("merchant_name").agg(
            F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))),
        named("transactions_pk", _shared_key_rows(transactions, "trans_num")),
        named("transactions_card_fk", transactions.where(F.col("cc_num").isNotNull())
              .join(cust_keys, "cc_num", "left_anti").agg(F.count(F.lit(1)).alias("violations"))),
        named("transactions_merchant_fk", transactions.where(F.col("merchant_id").isNotNull())
              .join(merch_keys, "merchant_id", "left_anti").agg(F.count(F.lit(1)).alias("violations"))),
        named("customers_text_length", customers.agg(
            F.count_if(_too_long(CUSTOMER_TEXT_LIMITS)).alias("violations"))),
        named("merchants_text_length", merchants.agg(
            F.count_if(_too_long(MERCHANT_TEXT_LIMITS)).alias("violations"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def load_counts(staged: DataFrame, customers: DataFrame, merchants: DataFrame,
                transactions: DataFrame) -> DataFrame:
    """Row counts of staging and of each modelled table."""
    parts = [("stg_transactions", staged), ("Customers", customers),
             ("Merchants", merchants), ("Transactions", transactions)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded")
        out = one if out is None else out.unionByName(one)
    return out


def merchant_category_conflicts(staged: DataFrame) -> DataFrame:
    """Merchant names staged under more than one category, one row per (name, category).

    Every staged row with a merchant and a category counts, repeats and old
    versions included, since the question is what the feeds sent.  Each row
    gives the rows staged under that category and their first and last
    arrival, so the master record can be fixed towards the category still
    being sent.  The (name, category) counts aggregate map-side first; the
    per-name window then runs over one row per category only, so a merchant
    holding a third of all rows never sits whole in one task.
    """
    per_category = (staged.where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
                    .groupBy(clean_merchant_name(F.col("merchant")).alias("merchant_name"),
                             "category")
                    .agg(F.count(F.lit(1)).alias("staged_rows"),
                         F.min("arrived_at").alias("first_arrived_at"),
                         F.max("arrived_at").alias("last_arrived_at")))
    per_name = Window.partitionBy("merchant_name")
    return (per_category
            .withColumn("categories_for_name", F.count(F.lit(1)).over(per_name))
            .where(F.col("categories_for_name") > 1))


# Validation rules of a staged row, as (name, predicate); names in ascending order.
def _staged_rules() -> list[tuple[str, Column]]:
    def outside(c: str, bound: int) -> Column:
        return F.coalesce((F.col(c) < -bound) | (F.col(c) > bound), F.lit(False))
    return [
        ("bad_label", F.coalesce(~F.col("is_fraud").isin(0, 1), F.lit(False))),
        ("bad_position", outside("lat", 90) | outside("merch_lat", 90)
         | outside("long", 180) | outside("merch_long", 180)),
        ("negative_amt", F.coalesce(F.col("amt") < 0, F.lit(False))),
        ("null_amt", F.col("amt").isNull()),
        ("null_cc_num", F.col("cc_num").isNull()),
        ("null_label", F.col("is_fraud").isNull()),
        ("null_merchant", F.col("merchant").isNull()),
        ("null_time", F.col("trans_date_trans_time").isNull()),
        ("null_trans_num", F.col("trans_num").isNull()),
        ("too_long", _too_long(STAGED_TEXT_LIMITS)),
    ]


def _failed_rules() -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in _staged_rules()])))


def validate_staging_rows(staged: DataFrame) -> DataFrame:
    """Each staged row breaking a rule, with the sorted names of the broken rules."""
    return (staged.select("src_file", "row_id", "trans_num", _failed_rules().alias("failed_rules"))
            .where(F.size("failed_rules") > 0)
            .dropDuplicates(["src_file", "row_id"]))


STAGED_ALL_COLUMNS = LAYOUT_COLUMNS + ["src_file", "arrived_at"]


def collapse_repeats(staged: DataFrame) -> DataFrame:
    """Staged rows with exact repeats (all 25 columns, NULL equal to NULL) collapsed.

    ``copies`` counts a row's repeats, ``versions`` and ``staged_rows`` the different
    rows and all rows of its transaction, and ``version_no`` numbers the different
    ones in no fixed order.  Rows are shuffled once, by transaction.
    """
    same = Window.partitionBy("trans_num")
    return (staged.repartition("trans_num").groupBy(*STAGED_ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumns({"versions": F.count(F.lit(1)).over(same), "staged_rows": F.sum("copies").over(same),
                          "version_no": F.row_number().over(same.orderBy("trans_num"))}))


def staged_versions(distinct_rows: DataFrame) -> DataFrame:
    """Per transaction id of `collapse_repeats`: staged rows, distinct rows, and whether they conflict."""
    return distinct_rows.where("version_no = 1").select(
        "trans_num", "staged_rows", F.col("versions").alias("distinct_rows"), (F.col("versions") > 1).alias("conflict"))


def split_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows that break a rule, whole and with ``failed_rules``, and the others."""
    judged = staged.withColumn("failed_rules", _failed_rules())
    return judged.where(F.size("failed_rules") > 0), judged.where(F.size("failed_rules") == 0).drop("failed_rules")


def settled_customers(facts: DataFrame) -> DataFrame:
    """One holder per card: the profile of its latest purchase."""
    return card_profiles(facts).select(*CUSTOMER_COLUMNS)


def settled_merchants(facts: DataFrame) -> DataFrame:
    """One row per merchant name, numbered from 1 by name.

    The category is the one that most of its transactions carry, the lowest by
    code points on a tie, and NULL only if none has one.  Transactions are
    counted by name and category first, so a busy merchant adds one row for
    each of its categories.
    """
    counted = facts.groupBy("merchant_name", "category").agg(F.count(F.lit(1)).alias("n"))
    most = F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), F.col("category")))
    merchants = counted.groupBy("merchant_name").agg(F.min_by("category", most).alias("category"))
    return global_row_number(merchants, [F.col("merchant_name").asc()], "_pos").select(
        (F.col("_pos") + 1).cast("int").alias("merchant_id"), "merchant_name", "category")


def conflicts(facts: DataFrame) -> DataFrame:
    """Cards with several holder profiles and merchant names with several categories: (kind, name, variants)."""
    def several(kind: str, key: str, *variant: str) -> DataFrame:
        return (facts.select(key, *variant).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
                .where("variants > 1").select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("name"), "variants"))
    return several("card_profiles", "cc_num", *CUSTOMER_COLUMNS[1:]).unionByName(
        several("merchant_categories", "merchant_name", "category"))


def joined_star(customers: DataFrame, merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every transaction with its merchant and the card's holder."""
    return transactions.join(merchants, "merchant_id").join(customers, "cc_num").select(
        "trans_num", "cc_num", "trans_date_trans_time", "amt", "is_fraud", "merchant_id", "merchant_name", "category",
        "first", "last", "street", "city", "state", "job", "dob")
