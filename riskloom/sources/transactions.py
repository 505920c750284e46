"""The transaction feed: schema contract, Parquet and headed-CSV readers.

Columns bind by name, never by position. The ten required columns must be present
(otherwise the read fails naming the sorted missing names); any other column is kept
unchanged. ``Amount`` and ``Value`` become doubles with NaN turned into NULL,
``PricingStrategy`` an integer, and every text column is left exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten columns every transaction feed must carry.
REQUIRED_COLUMNS = (
    "TransactionId",
    "CustomerId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "ProviderId",
    "Amount",
    "Value",
    "TransactionStartTime",
    "PricingStrategy",
)

# Target types of the typed columns; everything else stays as read.
_DOUBLE_COLUMNS = ("Amount", "Value")
_INT_COLUMNS = ("PricingStrategy", "FraudResult")


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"Required columns missing: {self.missing}")


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)


def nan_to_null(col):
    return F.when(~F.isnan(col), col)


def conform_transactions(df: DataFrame) -> DataFrame:
    """Apply the schema contract to an already-read frame, keeping column order."""
    require_columns(df)
    out = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if name in _DOUBLE_COLUMNS:
            out.append(nan_to_null(c.try_cast("double")).alias(name))
        elif name in _INT_COLUMNS:
            out.append(_to_int(c, dtype).alias(name))
        elif name in REQUIRED_COLUMNS and dtype != "string":
            out.append(c.cast("string").alias(name))
        else:
            out.append(c)
    return df.select(*out)


def _to_int(c, dtype: str):
    if dtype == "string":
        # "2" and "2.0" both denote the whole number 2.
        d = c.try_cast("double")
        return F.when(d == F.floor(d), d.cast("int"))
    return c.try_cast("int")


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a transaction feed (Parquet, or headed CSV read as text) under the contract."""
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        # Every field is read as text and cast by name; empty fields are NULL.
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')  # a quote inside a quoted value is doubled
            .option("multiLine", True)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported transaction format: {fmt}")
    return conform_transactions(raw)
