"""Measures and derived columns, all built from JVM-side expressions.

Rates are rounded half-up exactly: the ratio is computed in integer
arithmetic rather than through a double or a scale-limited decimal quotient,
so a value sitting just below a rounding edge is never pushed over it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division of two longs (SQL ``div``)."""
    return F.call_function("div", a, b)


def half_up_ratio(num: Column, den: Column, places: int, factor: int = 100,
                  precision: int = 10) -> Column:
    """``round(factor * num / den, places)`` half away from zero, as a decimal.

    ``num`` and ``den`` are integer columns; NULL when ``den`` is 0 or NULL.
    """
    num = num.cast("long")
    den = den.cast("long")
    scale = factor * 10 ** places
    q = _div(F.lit(2 * scale) * F.abs(num) + den, F.lit(2) * den)
    signed = F.when(num < 0, -q).otherwise(q)
    step = Decimal(1).scaleb(-places)
    out = (signed.cast("decimal(38,0)") * F.lit(step)).cast(f"decimal({precision},{places})")
    return F.when(den > 0, out)


def avg_amount_half_up(amount_sum: Column, amount_count: Column, precision: int = 14) -> Column:
    """Mean of a 2-place decimal from its exact sum and count, rounded half-up to cents."""
    cents = (amount_sum * 100).cast("long")
    n = amount_count.cast("long")
    q = _div(F.lit(2) * F.abs(cents) + n, F.lit(2) * n)
    signed = F.when(cents < 0, -q).otherwise(q)
    out = (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")
    return F.when(n > 0, out)


def fraud_sum(label: Column | None = None) -> Column:
    """Sum of the label where NULL labels add 0 (0 for an all-NULL group)."""
    label = F.col("is_fraud") if label is None else label
    return F.coalesce(F.sum(label.cast("long")), F.lit(0).cast("long"))


def fraud_loss() -> Column:
    """Sum of amounts over fraud rows, 0.00 when the group has none."""
    return F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))),
                      F.lit(Decimal("0.00"))).cast("decimal(20,2)")


def rate_aggs() -> list[Column]:
    """The shared counts: rows and fraud labels."""
    return [F.count(F.lit(1)).alias("total_txns"), fraud_sum().alias("fraud_txns")]


def with_rate(df, name: str = "fraud_rate_pct", places: int = 3):
    """Add ``100 * fraud_txns / total_txns`` rounded half-up to ``places``."""
    return df.withColumn(name, half_up_ratio(F.col("fraud_txns"), F.col("total_txns"), places))


def customer_name(first: Column | None = None, last: Column | None = None) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL."""
    first = F.col("first") if first is None else first
    last = F.col("last") if last is None else last
    return F.concat(first, F.lit(" "), last)


def txn_type(label: Column | None = None) -> Column:
    label = F.col("is_fraud") if label is None else label
    return F.when(label == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate"))


def age_band(dob: Column, at: Column, edges: tuple[int, int, int] = (30, 45, 60)) -> Column:
    """Band of completed years between birth and purchase; unknown ages go last."""
    a, b, c = edges
    age = F.timestamp_diff("YEAR", dob.cast("timestamp_ntz"), at)
    return (F.when(age < a, F.lit(f"1) Under {a}"))
            .when(age < b, F.lit(f"2) {a}-{b - 1}"))
            .when(age < c, F.lit(f"3) {b}-{c - 1}"))
            .otherwise(F.lit(f"4) {c}+")))


def amount_tier(amt: Column, edges: tuple[int, int, int, int] = (10, 50, 200, 1000)) -> Column:
    """Amount tier with exclusive upper edges; NULL amounts fall in the top tier."""
    a, b, c, d = edges
    return (F.when(amt < a, F.lit(f"1) < ${a}"))
            .when(amt < b, F.lit(f"2) ${a}-{b - 1}"))
            .when(amt < c, F.lit(f"3) ${b}-{c - 1}"))
            .when(amt < d, F.lit(f"4) ${c}-{d - 1}"))
            .otherwise(F.lit(f"5) ${d}+")))


EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the spherical law of cosines, in km.

    The cosine is clamped to [-1, 1]; any NULL coordinate gives NULL.
    """
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    cosine = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    clamped = F.when(cosine > 1.0, F.lit(1.0)).when(cosine < -1.0, F.lit(-1.0)).otherwise(cosine)
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a zone-less time, built from its fields (no zone shift)."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def hour_label(ts: Column) -> Column:
    """'yyyy-MM-dd HH' clock-hour label of a zone-less time."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d %02d", F.year(ts), F.month(ts),
                                                  F.dayofmonth(ts), F.hour(ts)))


# Full English weekday names, Sunday first, matching dayofweek() 1..7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_name(day_no: Column) -> Column:
    return F.when(day_no.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_no))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less time read as UTC."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("SECOND", epoch, ts)
