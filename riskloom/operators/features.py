"""Per-transaction derived columns and the per-customer behavioural features.

All 28 features come out of one ``groupBy(CustomerId).agg(...)``. Every aggregate is
mergeable, so Spark combines map-side before the shuffle and a customer holding a
large share of the feed costs one partial row per map task, not one huge task:
count / sum / avg / min / max / stddev are declarative aggregates, ``collect_set``
(exact distinct counts) and ``mode`` keep per-group buffers bounded by the number of
distinct values (products, categories, channels, providers, days), never by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.timeparse import (
    elapsed_days,
    parse_utc,
    utc_date,
    utc_hour,
    utc_weekday,
)

KEY = "CustomerId"
MISSING = "missing"

# Output columns of the feature table, in order (the key comes first).
AMOUNT_STATS = (
    "transaction_count",
    "signed_total_amount",
    "average_signed_amount",
    "std_signed_amount",
    "minimum_signed_amount",
    "maximum_signed_amount",
)
VALUE_STATS = (
    "total_transaction_value",
    "average_transaction_value",
    "std_transaction_value",
    "minimum_transaction_value",
    "maximum_transaction_value",
)
DEBIT_STATS = ("debit_transaction_count", "debit_ratio")
DISTINCT_COUNTS = (
    "unique_products",
    "unique_product_categories",
    "unique_channels",
    "unique_providers",
    "active_days",
)
TIME_PROFILE = (
    "average_transaction_hour",
    "weekend_transaction_ratio",
    "night_transaction_ratio",
)
ACTIVITY_SPAN = ("first_transaction", "last_transaction", "active_span_days")
DOMINANT = (
    "dominant_product_category",
    "dominant_channel",
    "dominant_provider",
    "dominant_pricing_strategy",
)
FEATURE_COLUMNS = (
    AMOUNT_STATS
    + VALUE_STATS
    + DEBIT_STATS
    + DISTINCT_COUNTS
    + TIME_PROFILE
    + ("first_transaction", "last_transaction")
    + DOMINANT
    + ("active_span_days",)
)

# Source column of each distinct count and each dominant value.
_DISTINCT_SOURCES = {
    "unique_products": "ProductId",
    "unique_product_categories": "ProductCategory",
    "unique_channels": "ChannelId",
    "unique_providers": "ProviderId",
    "active_days": "transaction_date",
}
_DOMINANT_SOURCES = {
    "dominant_product_category": "ProductCategory",
    "dominant_channel": "ChannelId",
    "dominant_provider": "ProviderId",
    "dominant_pricing_strategy": "PricingStrategy",
}


def amount_flags(amount: Column) -> tuple[Column, Column]:
    """``absolute_amount`` and ``is_debit`` (1 for a negative amount, else 0)."""
    clean = F.when(~F.isnan(amount), amount)
    return F.abs(clean), F.when(clean < 0, 1).otherwise(0)


def derive_amount_flags(tx: DataFrame) -> DataFrame:
    absolute, debit = amount_flags(F.col("Amount"))
    amount = F.when(~F.isnan("Amount"), F.col("Amount"))
    return tx.select(
        "TransactionId",
        amount.alias("Amount"),
        absolute.alias("absolute_amount"),
        debit.alias("is_debit"),
    )


def time_parts(event_time: Column) -> dict[str, Column]:
    hour = utc_hour(event_time)
    return {
        "transaction_date": utc_date(event_time),
        "transaction_hour": hour,
        "is_weekend": F.when(utc_weekday(event_time) >= 5, 1).otherwise(0),
        "is_night": F.when(hour.between(0, 5), 1).otherwise(0),
    }


def derive_time_parts(tx: DataFrame) -> DataFrame:
    """Calendar columns for rows whose time parses; rows that do not are left out."""
    ts = parse_utc(F.col("TransactionStartTime"))
    with_ts = tx.select("TransactionId", ts.alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    parts = time_parts(F.col("event_time"))
    return with_ts.select(
        "TransactionId", "event_time", *[c.alias(n) for n, c in parts.items()]
    )


def _with_derived(accepted: DataFrame, keep=()) -> DataFrame:
    """Add the per-row inputs of the aggregation to accepted rows (with event_time)."""
    _, debit = amount_flags(F.col("Amount"))
    parts = time_parts(F.col("event_time"))
    return accepted.select(
        KEY,
        *keep,
        "Amount",
        "Value",
        "ProductId",
        "ProductCategory",
        "ChannelId",
        "ProviderId",
        "PricingStrategy",
        "event_time",
        debit.alias("is_debit"),
        *[c.alias(n) for n, c in parts.items()],
    )


def _aggregates() -> dict[str, Column]:
    a, v = F.col("Amount"), F.col("Value")
    aggs: dict[str, Column] = {
        "transaction_count": F.count(F.lit(1)),
        "signed_total_amount": F.coalesce(F.sum(a), F.lit(0.0)),
        "average_signed_amount": F.avg(a),
        "std_signed_amount": F.coalesce(F.stddev_samp(a), F.lit(0.0)),
        "minimum_signed_amount": F.min(a),
        "maximum_signed_amount": F.max(a),
        "total_transaction_value": F.coalesce(F.sum(v), F.lit(0.0)),
        "average_transaction_value": F.avg(v),
        "std_transaction_value": F.coalesce(F.stddev_samp(v), F.lit(0.0)),
        "minimum_transaction_value": F.min(v),
        "maximum_transaction_value": F.max(v),
        "debit_transaction_count": F.sum("is_debit").cast("bigint"),
        "debit_ratio": F.avg(F.col("is_debit").cast("double")),
        "average_transaction_hour": F.avg(F.col("transaction_hour").cast("double")),
        "weekend_transaction_ratio": F.avg(F.col("is_weekend").cast("double")),
        "night_transaction_ratio": F.avg(F.col("is_night").cast("double")),
        "first_transaction": F.min("event_time"),
        "last_transaction": F.max("event_time"),
    }
    for name, src in _DISTINCT_SOURCES.items():
        aggs[name] = F.size(F.collect_set(src)).cast("bigint")
    for name, src in _DOMINANT_SOURCES.items():
        # Mode on the native type (2 beats 10 for PricingStrategy), then text.
        aggs[name] = F.coalesce(F.mode(F.col(src), True).cast("string"), F.lit(MISSING))
    return aggs


def customer_aggregate(accepted: DataFrame, columns=FEATURE_COLUMNS, by=()) -> DataFrame:
    """Group accepted rows by customer, and by the columns ``by``, and compute the requested
    feature columns."""
    aggs = _aggregates()
    needed = [c for c in columns if c != "active_span_days"]
    if "active_span_days" in columns:
        needed += [c for c in ("first_transaction", "last_transaction") if c not in needed]
    grouped = _with_derived(accepted, by).groupBy(KEY, *by).agg(*[aggs[c].alias(c) for c in needed])
    if "active_span_days" in columns:
        grouped = grouped.withColumn(
            "active_span_days",
            elapsed_days(F.col("first_transaction"), F.col("last_transaction")),
        )
    return grouped.select(KEY, *columns, *by)


def customer_features(accepted: DataFrame) -> DataFrame:
    """All 28 features, one row per customer, in the feature-table column order."""
    return customer_aggregate(accepted, FEATURE_COLUMNS)


def customer_features_as_of(accepted: DataFrame, cutoff: str) -> DataFrame:
    """Features from accepted rows strictly before ``cutoff`` (ISO text), plus ``as_of``."""
    cut = parse_utc(F.lit(cutoff))
    return customer_features(accepted.where(F.col("event_time") < cut)).withColumn(
        "as_of", cut
    )


def customer_features_at(accepted: DataFrame, times: list[str]) -> DataFrame:
    """Features as of each of ``times`` (ISO text), named in ``as_of``, from one read of the rows.

    A row counts for every time after it. It is copied for them only where all rows of its
    customer are, so the shuffle moves each row once whatever the number of times.
    """
    sources = {KEY, "Amount", "Value", "event_time", *_DISTINCT_SOURCES.values(), *_DOMINANT_SOURCES.values()}
    accepted = accepted.select(*[c for c in accepted.columns if c in sources]).repartition(KEY)
    later = F.filter(F.array(*[parse_utc(F.lit(t)) for t in times]), lambda t: F.col("event_time") < t)
    return customer_aggregate(accepted.withColumn("as_of", F.explode(later)), FEATURE_COLUMNS, ("as_of",))


def approx_distinct_counts(accepted: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct counts per customer from mergeable HLL sketches (bounded error).

    A sketch stays a short exact list of hashed values while a customer has few
    distinct values and switches to 2^lg_config_k registers beyond that, so small
    counts are exact and memory per customer is bounded however large the set.
    """
    derived = _with_derived(accepted)
    return derived.groupBy(KEY).agg(
        *[
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.col(src).cast("string") if src == "transaction_date" else F.col(src), lg_config_k)
            ).cast("bigint").alias(name)
            for name, src in _DISTINCT_SOURCES.items()
        ]
    )
