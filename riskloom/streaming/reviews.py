"""Streaming review store and streaming monthly sentiment trend.

Both keep a ledger of every delivered review row by review_id bucket. The store is
re-derived for touched buckets with the batch upsert rules (decided by scraped_at,
never by arrival order). The trend keeps exactly mergeable partial counts per
(bucket, bank, month); the trend itself sums those partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.operators import store
from riskloom.streaming.ledger import (
    BATCH,
    BUCKET,
    BucketedLedger,
    file_stream,
    kept_buckets,
    read_buckets,
    replace_buckets,
    run_to_end,
)


def review_upsert_stream(spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet",
                         buckets: int = 64, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch into the keyed store; returns the store."""
    root = state_dir.rstrip("/")
    buckets = kept_buckets(spark, root, buckets)
    ledger = BucketedLedger(f"{root}/ledger", "review_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = ledger.append(batch, batch_id)
        if touched:
            rows = ledger.rows(batch.sparkSession, touched).drop(BATCH)
            merged = store.upsert_reviews(store.incoming_rows(rows))
            keyed = merged.withColumn(BUCKET, F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int"))
            replace_buckets(keyed, f"{root}/store", touched)

    run_to_end(file_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(merge),
               f"{root}/checkpoint")
    return read_buckets(spark, f"{root}/store").select(*store.STORE_COLUMNS)


def monthly_sentiment_trend_stream(spark: SparkSession, source_dir: str, sentiment: DataFrame, banks: DataFrame,
                                   state_dir: str, file_glob: str = "*.parquet", buckets: int = 64,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-bank monthly trend; a later version of a review replaces the
    earlier one, late reviews still count. ``sentiment`` and ``banks`` are lookups."""
    root = state_dir.rstrip("/")
    buckets = kept_buckets(spark, root, buckets)
    ledger = BucketedLedger(f"{root}/ledger", "review_id", buckets)
    lookup_path = f"{root}/sentiment"
    sentiment.write.mode("overwrite").parquet(lookup_path)
    known = banks.select(F.col("bank_id").cast("bigint").alias("bank_id")).distinct()

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = ledger.append(batch, batch_id)
        if not touched:
            return
        rows = ledger.rows(s, touched).drop(BATCH)
        current = rv.clean_reviews(rows.drop(BUCKET)).withColumn(
            BUCKET, F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")
        )
        labelled = current.join(s.read.parquet(lookup_path), "review_id", "left").join(known, "bank_id")
        partial = labelled.groupBy(BUCKET, "bank_id", F.trunc("review_date", "month").alias("month")).agg(
            F.count(F.lit(1)).cast("bigint").alias("reviews"),
            *[F.count_if(F.col("sentiment_label") == lab).cast("bigint").alias(lab) for lab in rv.LABELS],
            F.count("sentiment_polarity").cast("bigint").alias("_labelled"),
            F.sum("sentiment_polarity").alias("_polarity"),
        )
        replace_buckets(partial, f"{root}/partials", touched)

    run_to_end(file_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(merge),
               f"{root}/checkpoint")
    partials = read_buckets(spark, f"{root}/partials")
    return partials.groupBy("bank_id", "month").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        *[F.sum(lab).cast("bigint").alias(lab) for lab in rv.LABELS],
        F.sum("_labelled").alias("_labelled"),
        F.sum("_polarity").alias("_polarity"),
    ).select(
        "bank_id", "month", "reviews", *rv.LABELS,
        F.when(F.col("_labelled") > 0, F.col("_polarity") / F.col("_labelled")).alias("mean_polarity"),
    )
