import os
import tempfile

from pyspark.sql import functions as F
from riskloom.plans import transactions as T
from riskloom.sources.transactions import read_transactions


def test_csv_feed_binds_by_name(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "wallet_transactions.parquet"))
    shuffled = raw.select(*reversed(raw.columns), F.lit("x").alias("Extra"))
    path = os.path.join(tempfile.mkdtemp(prefix="feed-"), "feed")
    shuffled.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    from_csv = read_transactions(spark, path, "csv")
    from_parquet = T.load_transactions(spark, sf0001)
    assert "Extra" in from_csv.columns
    cols = from_parquet.columns
    # In CSV an empty field is NULL.
    expected = from_parquet.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in from_parquet.dtypes]
    )
    assert from_csv.select(cols).exceptAll(expected).count() == 0
