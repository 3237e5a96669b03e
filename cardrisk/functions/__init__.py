"""Column expressions shared by the analyses."""

from cardrisk.functions.measures import (
    age_band, amount_tier, avg_amount_half_up, customer_name, distance_km,
    fraud_loss, fraud_sum, half_up_ratio, hour_label, month_label,
    ntz_epoch_seconds, rate_aggs, txn_type, weekday_name, with_rate,
)

__all__ = [
    "age_band", "amount_tier", "avg_amount_half_up", "customer_name",
    "distance_km", "fraud_loss", "fraud_sum", "half_up_ratio", "hour_label",
    "month_label", "ntz_epoch_seconds", "rate_aggs", "txn_type", "weekday_name",
    "with_rate",
]
