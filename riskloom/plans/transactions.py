"""Transaction feed jobs: scan, load gate, per-transaction columns, customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import validation as val
from riskloom.session import table_path
from riskloom.sources.transactions import read_transactions

TRANSACTIONS = "wallet_transactions"
DEFAULT_CUTOFF = "2024-07-01T00:00:00Z"


def load_transactions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(table_dir, TRANSACTIONS))


def load_accepted(spark: SparkSession, table_dir: str) -> DataFrame:
    return val.accepted_transactions(load_transactions(spark, table_dir))


# --- the feed ----------------------------------------------------------------


def transaction_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed under its schema contract: columns by name, extras kept, NaN as NULL."""
    return load_transactions(spark, table_dir)


def parse_timestamps_utc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row's time text parsed to a UTC instant, with ``is_valid``."""
    return val.parse_timestamps(load_transactions(spark, table_dir))


def duplicate_id_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows beyond the first per TransactionId, and ids carrying differing rows."""
    return val.duplicate_id_check(load_transactions(spark, table_dir))


def transaction_validation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """All five load checks with their violation counts."""
    raw = spark.read.parquet(table_path(table_dir, TRANSACTIONS))
    try:
        conformed = load_transactions(spark, table_dir)
    except ValueError:
        conformed = None
    return val.validation_report(raw, conformed)


def derive_amount_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Absolute amount and debit flag per transaction row."""
    return feat.derive_amount_flags(load_transactions(spark, table_dir))


def derive_time_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """UTC date, hour, weekend and night flags per parseable transaction row."""
    return feat.derive_time_parts(load_transactions(spark, table_dir))


# --- customer features -------------------------------------------------------


def customer_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """All 28 behavioural features per customer from the accepted rows."""
    return feat.customer_features(load_accepted(spark, table_dir))


def _part(spark, table_dir, columns) -> DataFrame:
    return feat.customer_aggregate(load_accepted(spark, table_dir), columns)


def customer_amount_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, sum, mean, sample std, min and max of the signed amount per customer."""
    return _part(spark, table_dir, feat.AMOUNT_STATS)


def customer_value_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum, mean, sample std, min and max of the unsigned value per customer."""
    return _part(spark, table_dir, feat.VALUE_STATS)


def customer_debit_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Debit count and debit share of all the customer's rows."""
    return _part(spark, table_dir, feat.DEBIT_STATS)


def customer_distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct products, categories, channels, providers and active UTC days."""
    return _part(spark, table_dir, feat.DISTINCT_COUNTS)


def customer_time_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean UTC hour, weekend share and night share per customer."""
    return _part(spark, table_dir, feat.TIME_PROFILE)


def customer_activity_span(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last transaction and the span between them in fractional days."""
    return _part(spark, table_dir, feat.ACTIVITY_SPAN)


def customer_dominant_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most frequent category, channel, provider and pricing strategy per customer."""
    return _part(spark, table_dir, feat.DOMINANT)


def customer_features_as_of(
    spark: SparkSession, table_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Point-in-time features from accepted rows strictly before ``cutoff``."""
    return feat.customer_features_as_of(load_accepted(spark, table_dir), cutoff)


def approx_customer_distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct counts per customer from fixed-size sketches."""
    return feat.approx_distinct_counts(load_accepted(spark, table_dir))


# --- results stated in SQL (DuckDB dialect) ---------------------------------------

# Accepted rows: NaN amounts as NULL, identical rows once, ids with differing rows
# dropped, strict ISO time parsed to an instant, CustomerId present.
ACCEPTED_ROWS_CTE = r"""
WITH raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
    CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value)
  FROM wallet_transactions
), dist AS (
  SELECT DISTINCT * FROM raw
), conflict AS (
  SELECT TransactionId FROM dist GROUP BY TransactionId HAVING count(*) > 1
), parsed AS (
  SELECT d.*,
    CASE WHEN regexp_full_match(TransactionStartTime,
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$')
                            THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END
                       AS TIMESTAMPTZ) END AS event_time
  FROM dist d
  WHERE TransactionId NOT IN (SELECT TransactionId FROM conflict)
), acc AS (
  SELECT *,
    epoch_us(event_time) AS us,
    CAST(floor(epoch_us(event_time) / 3600000000) % 24 AS INTEGER) AS hr,
    DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS dt,
    CAST((floor(epoch_us(event_time) / 86400000000) + 3) % 7 AS INTEGER) AS wd,
    CASE WHEN Amount < 0 THEN 1 ELSE 0 END AS is_debit
  FROM parsed WHERE event_time IS NOT NULL AND CustomerId IS NOT NULL
)
"""

_MODE_SQL = r"""
, {name}_m AS (
  SELECT CustomerId, CAST({col} AS VARCHAR) AS v FROM (
    SELECT CustomerId, {col}, row_number() OVER (
      PARTITION BY CustomerId ORDER BY count(*) DESC, {col}) AS rn
    FROM acc WHERE {col} IS NOT NULL GROUP BY CustomerId, {col}) WHERE rn = 1)
"""

_BASE_AGG_SQL = r"""
, base AS (
  SELECT CustomerId,
    count(*) AS transaction_count,
    coalesce(sum(Amount), 0) AS signed_total_amount,
    avg(Amount) AS average_signed_amount,
    coalesce(stddev_samp(Amount), 0) AS std_signed_amount,
    min(Amount) AS minimum_signed_amount,
    max(Amount) AS maximum_signed_amount,
    coalesce(sum(Value), 0) AS total_transaction_value,
    avg(Value) AS average_transaction_value,
    coalesce(stddev_samp(Value), 0) AS std_transaction_value,
    min(Value) AS minimum_transaction_value,
    max(Value) AS maximum_transaction_value,
    CAST(sum(is_debit) AS BIGINT) AS debit_transaction_count,
    avg(is_debit) AS debit_ratio,
    count(DISTINCT ProductId) AS unique_products,
    count(DISTINCT ProductCategory) AS unique_product_categories,
    count(DISTINCT ChannelId) AS unique_channels,
    count(DISTINCT ProviderId) AS unique_providers,
    count(DISTINCT dt) AS active_days,
    avg(hr) AS average_transaction_hour,
    avg(CASE WHEN wd >= 5 THEN 1 ELSE 0 END) AS weekend_transaction_ratio,
    avg(CASE WHEN hr BETWEEN 0 AND 5 THEN 1 ELSE 0 END) AS night_transaction_ratio,
    min(event_time) AS first_transaction,
    max(event_time) AS last_transaction,
    (max(us) - min(us)) / 86400000000.0 AS active_span_days
  FROM acc GROUP BY CustomerId
)
"""

_MODES = (
    ("cat", "ProductCategory"),
    ("chan", "ChannelId"),
    ("prov", "ProviderId"),
    ("price", "PricingStrategy"),
)

FEATURE_TABLE_SQL_BODY = (
    ACCEPTED_ROWS_CTE
    + _BASE_AGG_SQL
    + "".join(_MODE_SQL.format(name=n, col=c) for n, c in _MODES)
    + r"""
, features AS (
  SELECT b.CustomerId, transaction_count, signed_total_amount, average_signed_amount,
    std_signed_amount, minimum_signed_amount, maximum_signed_amount,
    total_transaction_value, average_transaction_value, std_transaction_value,
    minimum_transaction_value, maximum_transaction_value, debit_transaction_count,
    debit_ratio, unique_products, unique_product_categories, unique_channels,
    unique_providers, active_days, average_transaction_hour, weekend_transaction_ratio,
    night_transaction_ratio, first_transaction, last_transaction,
    coalesce(cat_m.v, 'missing') AS dominant_product_category,
    coalesce(chan_m.v, 'missing') AS dominant_channel,
    coalesce(prov_m.v, 'missing') AS dominant_provider,
    coalesce(price_m.v, 'missing') AS dominant_pricing_strategy,
    active_span_days
  FROM base b
  LEFT JOIN cat_m USING (CustomerId) LEFT JOIN chan_m USING (CustomerId)
  LEFT JOIN prov_m USING (CustomerId) LEFT JOIN price_m USING (CustomerId)
)
"""
)

CUSTOMER_FEATURES_SQL = FEATURE_TABLE_SQL_BODY + "SELECT * FROM features"


def _project_sql(columns) -> str:
    return FEATURE_TABLE_SQL_BODY + "SELECT CustomerId, " + ", ".join(columns) + " FROM features"


CUSTOMER_AMOUNT_STATS_SQL = _project_sql(feat.AMOUNT_STATS)
CUSTOMER_VALUE_STATS_SQL = _project_sql(feat.VALUE_STATS)
CUSTOMER_DEBIT_STATS_SQL = _project_sql(feat.DEBIT_STATS)
CUSTOMER_DISTINCT_COUNTS_SQL = _project_sql(feat.DISTINCT_COUNTS)
CUSTOMER_TIME_PROFILE_SQL = _project_sql(feat.TIME_PROFILE)
CUSTOMER_ACTIVITY_SPAN_SQL = _project_sql(feat.ACTIVITY_SPAN)
CUSTOMER_DOMINANT_CATEGORIES_SQL = _project_sql(feat.DOMINANT)

_PARSE_EXPR = r"""CASE WHEN regexp_full_match(TransactionStartTime,
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-]\d{2}:\d{2})$')
                            THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END
                       AS TIMESTAMPTZ) END"""

PARSE_TIMESTAMPS_UTC_SQL = rf"""
SELECT TransactionId, TransactionStartTime, {_PARSE_EXPR} AS event_time,
       ({_PARSE_EXPR}) IS NOT NULL AS is_valid
FROM wallet_transactions
"""

DERIVE_TIME_PARTS_SQL = rf"""
WITH p AS (SELECT TransactionId, {_PARSE_EXPR} AS event_time FROM wallet_transactions)
SELECT TransactionId, event_time,
  DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS transaction_date,
  CAST(floor(epoch_us(event_time) / 3600000000) % 24 AS INTEGER) AS transaction_hour,
  CASE WHEN (floor(epoch_us(event_time) / 86400000000) + 3) % 7 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN floor(epoch_us(event_time) / 3600000000) % 24 BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
FROM p WHERE event_time IS NOT NULL
"""

DERIVE_AMOUNT_FLAGS_SQL = r"""
SELECT TransactionId,
  CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
  abs(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS absolute_amount,
  CASE WHEN Amount < 0 THEN 1 ELSE 0 END AS is_debit
FROM wallet_transactions
"""

DUPLICATE_ID_CHECK_SQL = r"""
WITH raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
    CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value)
  FROM wallet_transactions
), per_id AS (
  SELECT TransactionId, count(*) AS n FROM raw GROUP BY TransactionId
), versions AS (
  SELECT TransactionId, count(*) AS v FROM (SELECT DISTINCT * FROM raw) GROUP BY TransactionId
)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_ids,
       CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       (SELECT count(*) FROM versions WHERE v > 1) AS conflicting_ids,
       sum(n - 1) = 0 AS passed
FROM per_id
"""

TRANSACTION_VALIDATION_REPORT_SQL = rf"""
WITH c AS (
  SELECT count(*) FILTER (WHERE ({_PARSE_EXPR}) IS NULL) AS invalid_timestamps,
         count(*) FILTER (WHERE CustomerId IS NULL) AS null_customer_ids,
         count(*) FILTER (WHERE isnan(Amount) OR isnan(Value)) AS nan_amounts,
         count(*) - count(DISTINCT coalesce(TransactionId, chr(0))) AS duplicate_ids
  FROM wallet_transactions
)
SELECT 'missing_columns' AS check_name, CAST(0 AS BIGINT) AS violations, false AS failed
UNION ALL SELECT 'invalid_timestamps', invalid_timestamps, invalid_timestamps > 0 FROM c
UNION ALL SELECT 'duplicate_ids', duplicate_ids, duplicate_ids > 0 FROM c
UNION ALL SELECT 'null_customer_ids', null_customer_ids, null_customer_ids > 0 FROM c
UNION ALL SELECT 'nan_amounts', nan_amounts, nan_amounts > 0 FROM c
"""

TRANSACTION_SCAN_SQL = r"""
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
  ProviderId, ProductId, ProductCategory, ChannelId,
  CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
  CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
  TransactionStartTime, PricingStrategy, FraudResult
FROM wallet_transactions
"""

CUSTOMER_FEATURES_AS_OF_SQL = (
    ACCEPTED_ROWS_CTE.replace(
        "FROM parsed WHERE event_time IS NOT NULL AND CustomerId IS NOT NULL",
        "FROM parsed WHERE event_time IS NOT NULL AND CustomerId IS NOT NULL"
        " AND event_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'",
    )
    + _BASE_AGG_SQL
    + "".join(_MODE_SQL.format(name=n, col=c) for n, c in _MODES)
    + FEATURE_TABLE_SQL_BODY[FEATURE_TABLE_SQL_BODY.index(", features AS ("):]
    + "SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS as_of FROM features"
)
