"""Recency / frequency / monetary segmentation and the proxy risk label.

RFM columns come straight from the customer feature table (last transaction,
transaction count, total value), so no second pass over the transaction feed is
needed. Scaling uses two global aggregates; clustering is MLlib k-means run to a
fixed point; cluster ids are renumbered by how disengaged each segment is.
"""

from __future__ import annotations


from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.timeparse import parse_utc

KEY = "CustomerId"
RFM = ("recency", "frequency", "monetary_value")
SCALED = ("recency_scaled", "frequency_scaled", "monetary_scaled")
LABEL = "is_high_risk"

# The 19 numeric and 4 categorical predictors the risk models may use, in model order.
NUMERIC_PREDICTORS = (
    "average_signed_amount",
    "std_signed_amount",
    "minimum_signed_amount",
    "maximum_signed_amount",
    "average_transaction_value",
    "std_transaction_value",
    "minimum_transaction_value",
    "maximum_transaction_value",
    "debit_transaction_count",
    "debit_ratio",
    "unique_products",
    "unique_product_categories",
    "unique_channels",
    "unique_providers",
    "active_days",
    "active_span_days",
    "average_transaction_hour",
    "weekend_transaction_ratio",
    "night_transaction_ratio",
)
CATEGORICAL_PREDICTORS = (
    "dominant_product_category",
    "dominant_channel",
    "dominant_provider",
    "dominant_pricing_strategy",
)
PREDICTORS = NUMERIC_PREDICTORS + CATEGORICAL_PREDICTORS


def default_snapshot(features: DataFrame) -> F.Column:
    """Latest event over all customers plus exactly 24 hours (a single scalar)."""
    latest = features.agg(F.max(F.unix_micros("last_transaction")).alias("m")).first().m
    if latest is None:
        raise ValueError("no transactions to take a snapshot from")
    return F.timestamp_micros(F.lit(latest + 86_400_000_000))


def with_rfm(features: DataFrame, snapshot=None) -> DataFrame:
    """``features`` with recency (whole days to the snapshot), frequency, monetary_value and
    snapshot."""
    if snapshot is None:
        snap = default_snapshot(features)
    elif isinstance(snapshot, str):
        snap = parse_utc(F.lit(snapshot))
    else:
        snap = F.lit(snapshot).cast("timestamp")
    elapsed_us = F.unix_micros(snap) - F.unix_micros(F.col("last_transaction"))
    return features.withColumns({
        "recency": F.floor(elapsed_us / F.lit(86_400_000_000)).cast("bigint"),
        "frequency": F.col("transaction_count").cast("bigint"),
        "monetary_value": F.coalesce(F.col("total_transaction_value"), F.lit(0.0)),
        "snapshot": snap,
    })


def rfm_metrics(features: DataFrame, snapshot=None) -> DataFrame:
    """The RFM columns of each customer and their snapshot."""
    return with_rfm(features, snapshot).select(KEY, *RFM, "snapshot")


def with_scaled_rfm(rfm: DataFrame) -> DataFrame:
    """``rfm`` with z-scores of its RFM columns (population deviation; 0 deviation -> 1) and
    the deterministic rule label (recent-inactive, infrequent, low spend)."""
    aggs = []
    for c in RFM:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    mom = rfm.agg(*aggs).first()
    cols = {}
    for c, out in zip(RFM, SCALED):
        m, s = mom[f"m_{c}"], mom[f"s_{c}"]
        div = 1.0 if not s else float(s)
        cols[out] = (F.col(c).cast("double") - F.lit(float(m or 0.0))) / F.lit(div)
    rule = (
        (F.col("recency_scaled") > 0) & (F.col("frequency_scaled") < 0) & (F.col("monetary_scaled") < 0)
    )
    return rfm.withColumns(cols).withColumn("rule_high_risk", rule.cast("int"))


def rule_labels_at(features: DataFrame) -> DataFrame:
    """``features`` of several times ``as_of`` with the rule label of each: RFM columns are taken
    with that time as the snapshot and scaled over its customers alone."""
    rows = features.withColumns({
        "recency": F.floor((F.unix_micros("as_of") - F.unix_micros("last_transaction")) / F.lit(86_400_000_000)),
        "frequency": F.col("transaction_count"),
        "monetary_value": F.coalesce(F.col("total_transaction_value"), F.lit(0.0)),
    })
    means = rows.groupBy("as_of").agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in RFM])
    # A z-score has the sign of the distance from the mean, which is all that the rule needs.
    low = {c: F.col(c).cast("double") - F.col(f"mean_{c}") < 0 for c in RFM}
    inactive = F.col("recency").cast("double") - F.col("mean_recency") > 0
    labelled = rows.join(F.broadcast(means), "as_of").withColumn(
        LABEL, (inactive & low["frequency"] & low["monetary_value"]).cast("int")
    )
    return labelled.select(*features.columns, LABEL)


def rfm_scale(rfm: DataFrame) -> DataFrame:
    """Scaled RFM columns and rule label of each customer."""
    return with_scaled_rfm(rfm).select(KEY, *SCALED, "rule_high_risk")


def engagement_score() -> F.Column:
    return F.col("recency_scaled") - F.col("frequency_scaled") - F.col("monetary_scaled")


def rfm_cluster(scaled: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 500) -> DataFrame:
    """k-means on the scaled RFM vector, run until assignments stop changing; ids
    renumbered so that a higher id means a less engaged segment."""
    vec = VectorAssembler(inputCols=list(SCALED), outputCol="_rfm").transform(scaled)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_rfm", predictionCol="_c",
                distanceMeasure="euclidean")
    model = km.fit(vec)
    assigned = model.transform(vec).drop("_rfm")
    order = assigned.groupBy("_c").agg(F.avg(engagement_score()).alias("_score")).orderBy("_score", "_c").collect()
    renumber = {r["_c"]: i for i, r in enumerate(order)}
    mapping = F.create_map(*[x for a, b in renumber.items() for x in (F.lit(a), F.lit(b))])
    return assigned.withColumn("rfm_cluster", mapping[F.col("_c")].cast("int")).drop("_c")


def proxy_risk_label(clustered: DataFrame) -> DataFrame:
    """is_high_risk = 1 for the cluster with the highest mean engagement score."""
    top = (
        clustered.groupBy("rfm_cluster").agg(F.avg(engagement_score()).alias("_s"))
        .orderBy(F.desc("_s"), F.desc("rfm_cluster")).first()
    )
    return clustered.withColumn(LABEL, (F.col("rfm_cluster") == F.lit(top.rfm_cluster)).cast("int"))


def check_binary_label(df: DataFrame, label: str = LABEL) -> None:
    row = df.agg(
        F.count_if(F.col(label).isNull()).alias("nulls"),
        F.count_if(~F.col(label).isin(0, 1)).alias("other"),
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ).first()
    if row.nulls or row.other or not row.pos or not row.neg:
        raise ValueError(
            f"label {label} must hold exactly 0 and 1 (nulls={row.nulls}, other={row.other}, "
            f"ones={row.pos}, zeros={row.neg})"
        )


def attach_target(features: DataFrame, scaled: DataFrame, label: DataFrame | None = None, extra=()) -> DataFrame:
    """``scaled`` (the features with RFM columns, scaled and not) with its label: the rule label,
    or that of the ``label`` table, joined by customer. Fails on customers without one."""
    if label is None:
        labelled = scaled.withColumn(LABEL, F.col("rule_high_risk"))
    else:
        labelled = scaled.join(label.select(KEY, *extra, LABEL), KEY, "left")
    if not labelled.where(F.col(LABEL).isNull() | F.col("recency").isNull()).isEmpty():
        raise ValueError("customers without RFM values or label")
    check_binary_label(labelled)
    return labelled.select(*features.columns, *RFM, *SCALED, *extra, LABEL)


def select_model_data(dataset: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """The 23 allowed predictors in model order, the key and an integer binary label.

    Everything the label was derived from (counts, totals, dates, RFM) is dropped.
    """
    missing = sorted(set(PREDICTORS + (label,)) - set(dataset.columns))
    if missing:
        raise ValueError(f"Required columns missing: {missing}")
    raw = F.col(label)
    out = dataset.select(key, *PREDICTORS, raw.alias("_raw"))
    check = out.agg(
        F.count_if(F.col("_raw").isNull()).alias("nulls"),
        F.count_if(F.col("_raw").cast("double") != F.col("_raw").cast("int").cast("double")).alias("frac"),
        F.count_if(~F.col("_raw").cast("int").isin(0, 1)).alias("other"),
        F.count_if(F.col("_raw").cast("int") == 1).alias("pos"),
        F.count_if(F.col("_raw").cast("int") == 0).alias("neg"),
    ).first()
    if check.nulls or check.frac or check.other or not check.pos or not check.neg:
        raise ValueError("the label must hold exactly the values 0 and 1")
    return out.withColumn(label, F.col("_raw").cast("int")).drop("_raw")


def segment_profile(table: DataFrame) -> DataFrame:
    """Size, share, mean RFM values, risk score and label of each RFM segment."""
    per = table.groupBy("rfm_cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg("monetary_value").alias("mean_monetary_value"),
        F.avg("recency_scaled").alias("mean_recency_scaled"),
        F.avg("frequency_scaled").alias("mean_frequency_scaled"),
        F.avg("monetary_scaled").alias("mean_monetary_scaled"),
        F.avg(engagement_score()).alias("risk_score"),
        F.max(LABEL).cast("int").alias(LABEL),
    )
    # One row per segment: the window over all rows spans k rows only.
    total = F.sum("customers").over(Window.partitionBy())
    return per.withColumn("share", F.col("customers") / total).select(
        "rfm_cluster", "customers", "share", "mean_recency", "mean_frequency", "mean_monetary_value",
        "mean_recency_scaled", "mean_frequency_scaled", "mean_monetary_scaled", "risk_score", LABEL,
    )
