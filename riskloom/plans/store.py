"""Review store jobs: idempotent upsert, integrity checks and the full store load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reviews as rv
from riskloom.operators import store
from riskloom.plans.reviews import BANKS, LEXICON, OUTPUTS, REVIEWS
from riskloom.session import table_path, work_dir
from riskloom.streaming.ledger import read_if_exists

SINCE = "2024-10-01T00:00:00Z"  # scrape time from which an incremental load takes its rows


def _read(spark, table_dir, name) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def review_upsert(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyed review store after loading every scrape run, written as a snapshot."""
    out = f"{(out_dir or work_dir(spark, 'review_upsert')).rstrip('/')}/store"
    table = store.upsert_reviews(store.incoming_rows(_read(spark, table_dir, REVIEWS)))
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def review_integrity_checks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Key, uniqueness, foreign-key and domain violations of the raw reviews and banks."""
    return store.integrity_checks(_read(spark, table_dir, REVIEWS), _read(spark, table_dir, BANKS))


def review_incremental_load(
    spark: SparkSession, table_dir: str, since: str = SINCE, out_dir: str | None = None
) -> DataFrame:
    """Merge the reviews scraped at ``since`` or later into the store that earlier loads left in
    ``out_dir``, and report what became of each. A new store takes in all earlier rows first."""
    table = store.review_table(f"{(out_dir or work_dir(spark, 'review_incremental_load')).rstrip('/')}/reviews")
    feed, start = _read(spark, table_dir, REVIEWS), F.lit(since).cast("timestamp")
    load = table.next_load(spark)
    if load == 0:
        store.merge_reviews(table, feed.where(F.col("scraped_at") < start), load)
        load += 1
    new = feed.where(F.col("scraped_at") >= start)
    store.merge_reviews(table, new, load)
    return store.load_report(table, new, start)


def review_version_history(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each review with the time it held, written as a table, so that past
    reports can be made again."""
    out = f"{(out_dir or work_dir(spark, 'review_version_history')).rstrip('/')}/history"
    versions = store.review_versions(store.incoming_rows(_read(spark, table_dir, REVIEWS)))
    store.version_history(versions).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def review_store_load(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load banks and enriched reviews into the keyed store; orphans go to rejects.

    Layout: ``banks/``, ``reviews/``, ``rejects/``, ``integrity/``. Every output is
    recomputed from the inputs and the stored banks, so a rerun leaves them unchanged.
    """
    out = (out_dir or work_dir(spark, "review_store_load")).rstrip("/")
    incoming_banks = _read(spark, table_dir, BANKS)
    # The stored banks are read, merged and written to a staging folder first, then
    # moved into place by a second write, so the stored table is never read and
    # overwritten by the same job.
    banks = store.upsert_banks(read_if_exists(spark, f"{out}/banks"), incoming_banks)
    banks.write.mode("overwrite").parquet(f"{out}/banks_staged")
    spark.read.parquet(f"{out}/banks_staged").write.mode("overwrite").parquet(f"{out}/banks")
    banks = spark.read.parquet(f"{out}/banks")

    reviews = store.upsert_reviews(store.incoming_rows(_read(spark, table_dir, REVIEWS)))
    known = banks.select(F.col("bank_id").cast("bigint").alias("bank_id"))
    reviews.join(known, "bank_id", "left_anti").write.mode("overwrite").parquet(f"{out}/rejects")
    stored = reviews.join(known, "bank_id", "left_semi")
    sentiment = rv.label_sentiment(_read(spark, table_dir, OUTPUTS))
    themed = rv.assign_themes(stored, _read(spark, table_dir, LEXICON))
    table = themed.join(sentiment, "review_id", "left").select(
        "review_id", "bank_id", "review_text", "rating", "review_date", "sentiment_label",
        F.col("sentiment_score").cast("decimal(7,6)").alias("sentiment_score"),
        F.col("sentiment_polarity").cast("decimal(7,6)").alias("sentiment_polarity"),
        "model_label", "identified_theme", "theme_keywords", "source", "created_at", "updated_at",
    )
    table.write.mode("overwrite").parquet(f"{out}/reviews")
    store.integrity_checks(_read(spark, table_dir, REVIEWS), banks).write.mode("overwrite").parquet(
        f"{out}/integrity"
    )
    return spark.read.parquet(f"{out}/reviews")


REVIEW_INTEGRITY_CHECKS_SQL = r"""
WITH per_id AS (
  SELECT review_id, count(*) AS n,
         count(DISTINCT (bank_id, review_text, rating, review_date)) AS v
  FROM app_reviews GROUP BY review_id
)
SELECT 'review_id_repeats' AS check_name, CAST(sum(n - 1) AS BIGINT) AS violations FROM per_id
UNION ALL SELECT 'review_id_conflicts', count(*) FILTER (WHERE v > 1) FROM per_id
UNION ALL SELECT 'bank_id_repeats', count(*) - count(DISTINCT bank_id) FROM banks
UNION ALL SELECT 'bank_name_repeats', count(bank_name) - count(DISTINCT bank_name) FROM banks
UNION ALL SELECT 'app_id_repeats', count(app_id) - count(DISTINCT app_id) FROM banks
UNION ALL SELECT 'unknown_bank', count(*) FROM app_reviews WHERE bank_id NOT IN (SELECT bank_id FROM banks)
UNION ALL SELECT 'bad_rating', count(*) FROM app_reviews WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
"""
REVIEW_INTEGRITY_CHECKS_SQL = (
    "SELECT check_name, violations, violations > 0 AS failed FROM (" + REVIEW_INTEGRITY_CHECKS_SQL + ")"
)

REVIEW_UPSERT_SQL = r"""
WITH norm AS (
  SELECT review_id, CAST(bank_id AS BIGINT) AS bank_id,
    trim(regexp_replace(review_text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS review_text,
    CAST(rating AS INTEGER) AS rating,
    CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}Z?)?')
          AND try_strptime(substr(review_date, 1, 10) || ' ' ||
                CASE WHEN length(review_date) > 10 THEN substr(review_date, 12, 8) ELSE '00:00:00' END,
                '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(review_date, 1, 10) AS DATE) END AS review_date,
    replace(lower(trim(source)), ' ', '_') AS source,
    scraped_at, thumbs_up
  FROM app_reviews
), inc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, scraped_at ORDER BY thumbs_up DESC, review_text DESC,
      rating DESC, review_date DESC, bank_id DESC, source DESC) AS rn
    FROM norm WHERE review_text IS NOT NULL AND review_text <> '' AND rating BETWEEN 1 AND 5
      AND review_date IS NOT NULL)
  WHERE rn = 1
), final AS (
  SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) = 1
), flagged AS (
  SELECT i.review_id, i.scraped_at,
    (i.bank_id, i.review_text, i.rating, i.review_date, i.source)
      IS DISTINCT FROM (f.bank_id, f.review_text, f.rating, f.review_date, f.source) AS changed
  FROM inc i JOIN final f USING (review_id)
), last_change AS (
  SELECT review_id, min(scraped_at) AS created_at, max(scraped_at) FILTER (WHERE changed) AS changed_at
  FROM flagged GROUP BY review_id
)
SELECT f.review_id, f.bank_id, f.review_text, f.rating, f.review_date, f.source, any_value(l.created_at) AS created_at,
  min(i.scraped_at) FILTER (WHERE l.changed_at IS NULL OR i.scraped_at > l.changed_at) AS updated_at
FROM final f JOIN last_change l USING (review_id) JOIN inc i USING (review_id)
GROUP BY ALL
"""


def review_store_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews the store load refuses: store rows whose bank_id is not in the bank
    table, with the reason, so orphan reviews can be audited and re-sent."""
    reviews = store.upsert_reviews(store.incoming_rows(_read(spark, table_dir, REVIEWS)))
    known = _read(spark, table_dir, BANKS).select(F.col("bank_id").cast("bigint").alias("bank_id"))
    return reviews.join(known, "bank_id", "left_anti").select(
        *store.STORE_COLUMNS, F.lit("unknown_bank").alias("reason")
    )


REVIEW_STORE_REJECTS_SQL = (
    "SELECT s.*, 'unknown_bank' AS reason FROM ("
    + REVIEW_UPSERT_SQL
    + ") s WHERE s.bank_id NOT IN (SELECT bank_id FROM banks)"
)
