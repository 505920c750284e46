"""Proxy target, modelling table, preprocessing fits and sampling jobs.

Jobs that need a label but are not the proxy-target job itself use the deterministic
rule label of the RFM scaling (recent-inactive, infrequent, low spend) so their
results are repeatable; the clustering label is produced by ``proxy_target_build``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import preprocess as pre
from riskloom.operators import rfm
from riskloom.operators import sampling
from riskloom.operators.stats import melt
from riskloom.plans.transactions import FEATURE_TABLE_SQL_BODY, load_accepted
from riskloom.session import materialize, work_dir

SEED = 42


def load_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feature table, materialised once in the checkpoint folder: the modelling
    jobs read it several times (moments, joins, checks) and must not recompute the
    feed de-duplication for each read."""
    return materialize(feat.customer_features(load_accepted(spark, table_dir)), "customer_features")


def _rule_dataset(spark, table_dir) -> DataFrame:
    features = load_features(spark, table_dir)
    scaled = rfm.with_scaled_rfm(rfm.with_rfm(features))
    # Fits read the dataset several times: materialise it once.
    return materialize(rfm.attach_target(features, scaled), "modelling_dataset")


# --- RFM and the proxy target ------------------------------------------------------


def rfm_metrics(spark: SparkSession, table_dir: str, snapshot=None) -> DataFrame:
    """Recency in whole days to the snapshot, frequency and monetary value per customer."""
    return rfm.rfm_metrics(load_features(spark, table_dir), snapshot)


def rfm_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """z-scored RFM columns and the rule label."""
    return rfm.rfm_scale(rfm.rfm_metrics(load_features(spark, table_dir)))


def _clustered(spark, table_dir) -> DataFrame:
    scaled = rfm.rfm_scale(rfm.rfm_metrics(load_features(spark, table_dir)))
    return rfm.rfm_cluster(scaled, k=3, seed=SEED)


def rfm_cluster(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three engagement segments on the scaled RFM vector (2 = least engaged)."""
    return _clustered(spark, table_dir).select(rfm.KEY, "rfm_cluster")


def proxy_risk_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """The least engaged segment labelled high risk."""
    return rfm.proxy_risk_label(_clustered(spark, table_dir)).select(rfm.KEY, "rfm_cluster", rfm.LABEL)


def build_proxy_target(spark: SparkSession, table_dir: str) -> DataFrame:
    features = load_features(spark, table_dir)
    scaled = rfm.with_scaled_rfm(rfm.with_rfm(features))
    clustered = rfm.rfm_cluster(scaled.select(rfm.KEY, *rfm.SCALED), k=3, seed=SEED)
    return rfm.attach_target(features, scaled, rfm.proxy_risk_label(clustered), extra=("rfm_cluster",))


def proxy_target_build(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features + RFM + scaled RFM + segment + label, written as the modelling table."""
    out_dir = out_dir or work_dir(spark, "proxy_target_build")
    path = f"{out_dir.rstrip('/')}/modelling_table"
    build_proxy_target(spark, table_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def risk_segment_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Size, share, mean RFM and risk score of each segment."""
    return rfm.segment_profile(proxy_target_build(spark, table_dir))


def modeling_dataset(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features joined to RFM columns and the rule label, one row per customer."""
    return _rule_dataset(spark, table_dir)


def select_model_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 23 predictors in model order plus the integer label."""
    return rfm.select_model_data(_rule_dataset(spark, table_dir))


# --- preprocessing fits ----------------------------------------------------------------


def impute_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact median fill value and null count of each numeric predictor."""
    table = pre.MedianImputer(inputCols=list(rfm.NUMERIC_PREDICTORS)).fit_table(load_features(spark, table_dir))
    empty = [r.feature for r in table.where(F.col("median").isNull()).select("feature").collect()]
    if empty:
        raise ValueError(f"Columns without any observed value: {sorted(empty)}")
    return table.select("feature", "median", "null_count")


def approx_median_impute(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median fill values from an approximate quantile sketch (rank error ~1/accuracy)."""
    long = melt(load_features(spark, table_dir), rfm.NUMERIC_PREDICTORS)
    long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_count"),
    )


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean, population deviation and divisor of each median-imputed numeric predictor."""
    features = load_features(spark, table_dir)
    imputed = pre.MedianImputer(inputCols=list(rfm.NUMERIC_PREDICTORS)).fit(features).transform(features)
    return pre.scaling_table(imputed, rfm.NUMERIC_PREDICTORS)


def impute_most_frequent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most frequent value and null count of each categorical predictor."""
    return pre.most_frequent_table(load_features(spark, table_dir), rfm.CATEGORICAL_PREDICTORS)


def woe_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Smoothed, clipped WoE per categorical predictor and category (rule label)."""
    data = _rule_dataset(spark, table_dir)
    return pre.woe_table(data, rfm.CATEGORICAL_PREDICTORS, rfm.LABEL, 0.5)


def preprocess_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The design matrix: imputed, scaled numerics then WoE-encoded categoricals."""
    data = _rule_dataset(spark, table_dir)
    model = pre.build_preprocessor(rfm.NUMERIC_PREDICTORS, rfm.CATEGORICAL_PREDICTORS, rfm.LABEL).fit(data)
    out = model.transform(data)
    return out.select(
        rfm.KEY,
        *[F.col(c).cast("double").alias(c) for c in rfm.NUMERIC_PREDICTORS],
        *[F.col("woe_" + c) for c in rfm.CATEGORICAL_PREDICTORS],
    )


# --- sampling --------------------------------------------------------------------------


def _split(spark, table_dir) -> DataFrame:
    data = _rule_dataset(spark, table_dir).select(rfm.KEY, rfm.LABEL)
    return sampling.stratified_split(data, rfm.KEY, rfm.LABEL, 0.2, SEED)


def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seeded 80/20 split of customers with exact per-class test counts."""
    return _split(spark, table_dir).select(rfm.KEY, rfm.LABEL, "split")


def stratified_kfold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five class-balanced folds over the training customers."""
    train = _split(spark, table_dir).where(F.col("split") == "train").drop("split")
    return sampling.stratified_folds(train, rfm.KEY, rfm.LABEL, 5, SEED).select(rfm.KEY, rfm.LABEL, "fold")


def balanced_class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Balanced weight n / (2 n_class) of each class over the training customers."""
    train = _split(spark, table_dir).where(F.col("split") == "train")
    return sampling.balanced_class_weights(train, rfm.LABEL)


# --- results stated in SQL (DuckDB dialect) ---------------------------------------

_RFM_CTE = r"""
, rfm AS (
  SELECT CustomerId,
    CAST(floor((epoch_us((SELECT max(last_transaction) FROM features) + INTERVAL 1 DAY)
                - epoch_us(last_transaction)) / 86400000000) AS BIGINT) AS recency,
    transaction_count AS frequency,
    coalesce(total_transaction_value, 0) AS monetary_value,
    (SELECT max(last_transaction) FROM features) + INTERVAL 1 DAY AS snapshot
  FROM features
), mom AS (
  SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
         avg(monetary_value) mm, stddev_pop(monetary_value) sm FROM rfm
), scaled AS (
  SELECT CustomerId,
    (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS recency_scaled,
    (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS frequency_scaled,
    (monetary_value - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS monetary_scaled
  FROM rfm, mom
), labelled AS (
  SELECT *, CAST(recency_scaled > 0 AND frequency_scaled < 0 AND monetary_scaled < 0 AS INTEGER)
    AS rule_high_risk FROM scaled
), dataset AS (
  SELECT f.*, r.recency, r.frequency, r.monetary_value, l.recency_scaled, l.frequency_scaled,
         l.monetary_scaled, l.rule_high_risk AS is_high_risk
  FROM features f JOIN rfm r USING (CustomerId) JOIN labelled l USING (CustomerId)
)
"""

RFM_METRICS_SQL = FEATURE_TABLE_SQL_BODY + _RFM_CTE + "SELECT * FROM rfm"
RFM_SCALE_SQL = FEATURE_TABLE_SQL_BODY + _RFM_CTE + "SELECT * FROM labelled"
MODELING_DATASET_SQL = FEATURE_TABLE_SQL_BODY + _RFM_CTE + "SELECT * FROM dataset"
SELECT_MODEL_DATA_SQL = (
    FEATURE_TABLE_SQL_BODY
    + _RFM_CTE
    + "SELECT CustomerId, "
    + ", ".join(rfm.PREDICTORS)
    + ", CAST(is_high_risk AS INTEGER) AS is_high_risk FROM dataset"
)

_NUM_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features" for c in rfm.NUMERIC_PREDICTORS
)
_CAT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, is_high_risk FROM dataset"
    for c in rfm.CATEGORICAL_PREDICTORS
)

IMPUTE_MEDIAN_SQL = (
    FEATURE_TABLE_SQL_BODY
    + f", long AS ({_NUM_LONG})\n"
    + "SELECT feature, median(value) AS median, count(*) FILTER (WHERE value IS NULL) AS null_count "
    + "FROM long GROUP BY feature"
)

STANDARD_SCALE_SQL = (
    FEATURE_TABLE_SQL_BODY
    + f", long AS ({_NUM_LONG}), med AS (SELECT feature, median(value) AS m FROM long GROUP BY feature)\n"
    + ", filled AS (SELECT l.feature, coalesce(l.value, med.m) AS v FROM long l JOIN med USING (feature))\n"
    + "SELECT feature, avg(v) AS mean, stddev_pop(v) AS std, "
    + "CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS divisor FROM filled GROUP BY feature"
)

IMPUTE_MOST_FREQUENT_SQL = (
    FEATURE_TABLE_SQL_BODY
    + ", long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM features" for c in rfm.CATEGORICAL_PREDICTORS
    )
    + ")\n"
    + ", counts AS (SELECT feature, value, count(*) n FROM long GROUP BY ALL)\n"
    + ", top AS (SELECT feature, value FROM (SELECT *, row_number() OVER (PARTITION BY feature "
    + "ORDER BY n DESC, value) rn FROM counts WHERE value IS NOT NULL) WHERE rn = 1)\n"
    + "SELECT f.feature, t.value AS fill_value, "
    + "CAST(coalesce(sum(n) FILTER (WHERE f.value IS NULL), 0) AS BIGINT) AS null_count "
    + "FROM counts f LEFT JOIN top t USING (feature) GROUP BY f.feature, t.value"
)

WOE_FIT_SQL = (
    FEATURE_TABLE_SQL_BODY
    + _RFM_CTE
    + f", long AS ({_CAT_LONG})\n"
    + ", c AS (SELECT feature, coalesce(value, '__missing__') AS category, "
    + "CAST(sum(is_high_risk) AS BIGINT) AS events, CAST(sum(1 - is_high_risk) AS BIGINT) AS non_events "
    + "FROM long GROUP BY ALL)\n"
    + ", t AS (SELECT *, sum(events) OVER (PARTITION BY feature) AS E, "
    + "sum(non_events) OVER (PARTITION BY feature) AS N, count(*) OVER (PARTITION BY feature) AS K FROM c)\n"
    + "SELECT feature, category, events, non_events, greatest(-20, least(20, "
    + "ln(((non_events + 0.5) / (N + 0.5 * K)) / ((events + 0.5) / (E + 0.5 * K))))) AS woe FROM t"
)
