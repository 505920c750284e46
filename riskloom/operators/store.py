"""The keyed review store: idempotent upsert of scrape runs and integrity checks.

The store replaces a database table with key constraints: every load writes a new
snapshot computed from the incoming rows, keyed by review_id, and the constraints
become counted checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.reviews import normalised, valid_review
from riskloom.sources.keyed_table import KeyedTable

CONTENT = ("bank_id", "review_text", "rating", "review_date", "source")
STORE_COLUMNS = ("review_id", *CONTENT, "created_at", "updated_at")
# A version's columns, in the order in which they decide between rows of one run.
VERSION = ("scraped_at", "thumbs_up", "review_text", "rating", "review_date", "bank_id", "source")
STORE_SCHEMA = (
    "review_id string, bank_id long, review_text string, rating int, review_date date, source string,"
    " created_at timestamp, updated_at timestamp, versions array<struct<scraped_at: timestamp, thumbs_up: long,"
    " review_text: string, rating: int, review_date: date, bank_id: long, source: string>>"
)


def incoming_rows(raw: DataFrame) -> DataFrame:
    """Feed rows that pass the row rules, normalised; each row stands on its own."""
    return normalised(raw).where(valid_review())


def _content(version: Column) -> Column:
    return F.struct(*[version[c] for c in CONTENT])


def review_versions(incoming: DataFrame) -> DataFrame:
    """``review_id`` and ``versions``, its rows in order of their scrape runs.

    Of rows that one run delivered for a review, one counts: that with the most helpful votes,
    then the larger text and so on through VERSION. Copies collapse before the shuffle, and a
    review has no more versions than there are runs.
    """
    version = F.struct(*VERSION)
    one_per_run = incoming.groupBy("review_id", "scraped_at").agg(F.max(version).alias("version"))
    return one_per_run.groupBy("review_id").agg(F.sort_array(F.collect_list("version")).alias("versions"))


def store_rows(reviews: DataFrame) -> DataFrame:
    """Store columns and ``versions`` of reviews (review_id, versions).

    Content comes from the last version; created_at is the first sighting; updated_at the first
    sighting after the last change.
    """
    last = F.element_at("versions", -1)
    older = F.filter("versions", lambda v: ~_content(v).eqNullSafe(_content(last)))
    changed = F.get(older, F.size(older) - 1)["scraped_at"]
    settled = F.filter("versions", lambda v: F.col("changed").isNull() | (v["scraped_at"] > F.col("changed")))
    return reviews.withColumn("changed", changed).select(
        "review_id",
        *[last[c].alias(c) for c in CONTENT],
        F.get("versions", F.lit(0))["scraped_at"].alias("created_at"),
        F.get(settled, F.lit(0))["scraped_at"].alias("updated_at"),
        "versions",
    )


def upsert_reviews(incoming: DataFrame) -> DataFrame:
    """Store rows from normalised incoming rows (all runs so far). Replaying a run changes
    nothing, and neither does the order of arrival."""
    return store_rows(review_versions(incoming)).select(*STORE_COLUMNS)


def review_table(path: str) -> KeyedTable:
    """The review store that is kept between loads. It holds the versions of each review, so
    that a row of any run, also one that comes late, finds its place among them."""
    return KeyedTable(path, "review_id", STORE_SCHEMA)


def merge_reviews(table: KeyedTable, raw: DataFrame, load: int) -> None:
    """Merge feed rows into the stored reviews. Only stored reviews that occur among the rows
    are read and written again."""
    incoming = incoming_rows(raw)
    stored = table.current(raw.sparkSession, incoming.select("review_id"), before=load)
    known = stored.select("review_id", F.inline("versions"))
    table.write(store_rows(review_versions(incoming.select(*known.columns).unionByName(known))), load)


def load_report(table: KeyedTable, raw: DataFrame, since: Column) -> DataFrame:
    """What became of each review among the feed rows ``raw``, all scraped at ``since`` or later
    and merged into ``table``: (review_id, action, created_at, updated_at).

    ``rejected``: no row passed the rules; ``inserted``: not seen before ``since``; ``updated``:
    its content changed; ``unchanged``: it did not. It is read from the store alone, so a
    repeated load reports the same.
    """
    valid = F.coalesce(valid_review(), F.lit(False))
    seen = normalised(raw).groupBy("review_id").agg(F.max(valid).alias("valid"))
    stored = table.current(raw.sparkSession, seen).select("review_id", "created_at", "updated_at")
    action = (
        F.when(~F.col("valid"), "rejected")
        .when(F.col("created_at") >= since, "inserted")
        .when(F.col("updated_at") >= since, "updated")
        .otherwise("unchanged")
    )
    return seen.join(stored, "review_id", "left").select("review_id", action.alias("action"), "created_at", "updated_at")


def version_history(reviews: DataFrame) -> DataFrame:
    """Each content that reviews (review_id, versions) ever had, with the time it held."""
    first = F.filter(
        "versions", lambda v, i: (i == 0) | ~_content(v).eqNullSafe(_content(F.get("versions", i - 1)))
    )
    numbered = reviews.select("review_id", first.alias("starts")).select(
        "review_id", "starts", F.posexplode("starts").alias("at", "version")
    )
    before, after = F.get("starts", F.col("at") - 1), F.get("starts", F.col("at") + 1)
    return numbered.select(
        "review_id",
        (F.col("at") + 1).alias("version"),
        *[F.col("version")[c].alias(c) for c in CONTENT],
        F.col("version")["scraped_at"].alias("valid_from"),
        after["scraped_at"].alias("valid_to"),
        (F.col("version")["rating"] - before["rating"]).alias("rating_change"),
    )


def integrity_checks(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """The seven constraint checks as (check_name, violations, failed). Names and app ids must
    be unique where they are given: several nulls are no repeats."""
    per_id = reviews.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("bank_id", "review_text", "rating", "review_date")).alias("_mx"),
        F.min(F.struct("bank_id", "review_text", "rating", "review_date")).alias("_mn"),
    )
    rid = per_id.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("review_id_repeats"),
        F.count_if(~F.col("_mx").eqNullSafe(F.col("_mn"))).cast("bigint").alias("review_id_conflicts"),
    )
    b = banks.agg(
        (F.count(F.lit(1)) - F.count_distinct("bank_id")).alias("bank_id_repeats"),
        (F.count("bank_name") - F.count_distinct("bank_name")).alias("bank_name_repeats"),
        (F.count("app_id") - F.count_distinct("app_id")).alias("app_id_repeats"),
    )
    known = banks.select(F.col("bank_id").cast("bigint").alias("_bid")).distinct()
    unknown = reviews.join(known, reviews["bank_id"].cast("bigint") == known["_bid"], "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_bank")
    )
    bad = reviews.agg(F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("bad_rating"))
    parts = [
        rid.select(F.expr("stack(2, 'review_id_repeats', review_id_repeats, 'review_id_conflicts', review_id_conflicts)")),
        b.select(F.expr("stack(3, 'bank_id_repeats', bank_id_repeats, 'bank_name_repeats', bank_name_repeats,"
                        " 'app_id_repeats', app_id_repeats)")),
        unknown.select(F.lit("unknown_bank"), F.col("unknown_bank")),
        bad.select(F.lit("bad_rating"), F.col("bad_rating")),
    ]
    out = None
    for p in parts:
        p = p.toDF("check_name", "violations").select("check_name", F.col("violations").cast("bigint"))
        out = p if out is None else out.unionByName(p)
    return out.withColumn("failed", F.col("violations") > 0)


def upsert_banks(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Banks keyed by bank_id: incoming rows replace stored rows with the same key."""
    if current is None:
        return incoming
    return current.join(incoming.select("bank_id"), "bank_id", "left_anti").unionByName(incoming)
