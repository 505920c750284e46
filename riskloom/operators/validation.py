"""Load gate for the transaction feed: time parsing, repeated ids, quarantine reasons.

Where a strict loader would refuse the whole feed, these operators keep going and
say, per row, why a row cannot be used:

* ``conflicting_id``  its TransactionId occurs with differing contents (all such rows)
* ``repeat``          an identical copy of another row (one copy of each group stays)
* ``bad_timestamp``   null or unparseable TransactionStartTime
* ``null_customer``   null CustomerId

Content comparison uses every column of the row, but only rows whose id occurs again need it:
ids are counted first, and all other rows pass without a shuffle of their contents or a copy in
memory. Identical rows are collapsed with a map-side combined aggregation keyed by the whole
row, so a customer or id that holds a large share of the feed never lands in one task before it
has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.timeparse import parse_utc
from riskloom.session import materialize
from riskloom.sources.transactions import REQUIRED_COLUMNS

REASONS = ("conflicting_id", "repeat", "bad_timestamp", "null_customer")

_ID = "TransactionId"
_COPIES = "_copies"
_CONFLICT = "_conflict"


def parse_timestamps(tx: DataFrame) -> DataFrame:
    """One row per input row: the time text, its UTC instant and whether it parsed."""
    ts = parse_utc(F.col("TransactionStartTime"))
    return tx.select(
        _ID,
        "TransactionStartTime",
        ts.alias("event_time"),
        ts.isNotNull().alias("is_valid"),
    )


def split_by_repetition(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose TransactionId occurs once, and all others.

    Ids are counted by their hashes, so that a task holds a number per id and not its text. Two
    ids of one hash count as repeated, which only means that their rows are compared whole. The
    repeated hashes are written first: Spark then knows that they are few and sends them to the
    rows, where it would otherwise shuffle the whole feed.
    """
    hashed = F.xxhash64(_ID)
    counted = tx.groupBy(hashed.alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(counted.where(F.col("_n") > 1).select("_repeated"), "repeated_ids")
    same_id = hashed == repeated["_repeated"]
    return tx.join(repeated, same_id, "left_anti"), tx.join(repeated, same_id, "left_semi")


def distinct_rows_with_copies(tx: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of identical copies delivered."""
    return tx.groupBy(*[F.col(f"`{c}`") for c in tx.columns]).agg(
        F.count(F.lit(1)).alias(_COPIES)
    )


def conflicting_ids(distinct_rows: DataFrame) -> DataFrame:
    """TransactionIds that occur with at least two differing rows."""
    return (
        distinct_rows.groupBy(_ID)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select(_ID)
    )


def _flag_conflicts(distinct_rows: DataFrame) -> DataFrame:
    # The conflicting set is tiny next to the feed; adaptive execution turns this
    # into a broadcast join at run time when it is small, and splits skewed ids
    # otherwise. Null ids equal each other, as in the duplicate check.
    bad = conflicting_ids(distinct_rows).select(F.col(_ID).alias("_conflict_id"), F.lit(True).alias(_CONFLICT))
    joined = distinct_rows.join(bad, distinct_rows[_ID].eqNullSafe(bad["_conflict_id"]), "left")
    return joined.drop("_conflict_id").withColumn(_CONFLICT, F.coalesce(F.col(_CONFLICT), F.lit(False)))


def classify(tx: DataFrame) -> DataFrame:
    """Distinct rows with their copy count, parsed ``event_time`` and first-copy ``reason``.

    This is the compact ledger of the feed: at most one row per distinct input row.
    Accepted rows and the per-row quarantine both derive from it, so a job that needs
    both reads (or writes) it once.
    """
    single, repeated = split_by_repetition(tx)
    single = single.withColumns({_COPIES: F.lit(1).cast("bigint"), _CONFLICT: F.lit(False)})
    flagged = single.unionByName(_flag_conflicts(distinct_rows_with_copies(repeated)))
    event_time = parse_utc(F.col("TransactionStartTime"))
    return flagged.withColumn("event_time", event_time).withColumn(
        "reason",
        F.when(F.col(_CONFLICT), F.lit("conflicting_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(F.col("CustomerId").isNull(), F.lit("null_customer")),
    ).drop(_CONFLICT)


def accepted_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop(_COPIES, "reason")


def tagged_from(classified: DataFrame) -> DataFrame:
    """One row per input row: copies beyond the first become ``repeat`` unless the id
    conflicts. Rows are rebuilt from copy counts, without a window over any key."""
    copy = F.explode(F.sequence(F.lit(1), F.col(_COPIES).cast("int"))).alias("_copy")
    return (
        classified.select("*", copy)
        .withColumn(
            "reason",
            F.when(F.col("reason") == "conflicting_id", F.col("reason"))
            .when(F.col("_copy") > 1, F.lit("repeat"))
            .otherwise(F.col("reason")),
        )
        .drop(_COPIES, "_copy")
    )


def accepted_transactions(tx: DataFrame) -> DataFrame:
    """Rows the feature jobs use, each once, with the parsed ``event_time`` added.

    Drops every row of a conflicting id, keeps one copy of identical rows, and keeps
    only rows with a parseable time and a CustomerId.
    """
    return accepted_from(classify(tx))


def tag_rows(tx: DataFrame) -> DataFrame:
    """Every input row with its quarantine ``reason`` (NULL when accepted)."""
    return tagged_from(classify(tx))


def duplicate_id_check(tx: DataFrame) -> DataFrame:
    """Repeated-id gate as one row: totals, repeats beyond the first, conflicting ids."""
    per_id = (
        distinct_rows_with_copies(tx)
        .groupBy(_ID)
        .agg(F.sum(_COPIES).alias("rows"), F.count(F.lit(1)).alias("versions"))
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("conflicting_ids"),
    ).withColumn("passed", F.col("duplicate_rows") == 0)


def validation_report(raw: DataFrame, tx: DataFrame | None = None) -> DataFrame:
    """Every reason a strict load would refuse the feed, one row per check.

    ``raw`` is the feed as read (before the contract is applied); ``tx`` the conformed
    feed. When required columns are missing only that check can be evaluated and the
    others report 0.
    """
    spark = raw.sparkSession
    missing = len(set(REQUIRED_COLUMNS) - set(raw.columns))
    if missing:
        rows = [("missing_columns", missing), ("invalid_timestamps", 0), ("duplicate_ids", 0),
                ("null_customer_ids", 0), ("nan_amounts", 0)]
        return spark.createDataFrame(rows, "check_name string, violations bigint").withColumn(
            "failed", F.col("violations") > 0
        )
    ts = parse_utc(F.col("TransactionStartTime").cast("string"))
    amount = F.col("Amount").try_cast("double")
    value = F.col("Value").try_cast("double")
    counts = raw.agg(
        F.count_if(ts.isNull()).alias("invalid_timestamps"),
        F.count_if(F.col("CustomerId").isNull()).alias("null_customer_ids"),
        F.count_if(F.isnan(amount) | F.isnan(value)).alias("nan_amounts"),
    )
    direct = counts.select(
        F.expr(
            "stack(3, 'invalid_timestamps', invalid_timestamps,"
            " 'null_customer_ids', null_customer_ids, 'nan_amounts', nan_amounts)"
            " as (check_name, violations)"
        )
    )
    dup = duplicate_id_check(tx if tx is not None else raw).select(
        F.lit("duplicate_ids").alias("check_name"), F.col("duplicate_rows").alias("violations")
    )
    fixed = spark.createDataFrame([("missing_columns", 0)], "check_name string, violations bigint")
    order = {"missing_columns": 0, "invalid_timestamps": 1, "duplicate_ids": 2,
             "null_customer_ids": 3, "nan_amounts": 4}
    stacked = fixed.unionByName(direct.select("check_name", F.col("violations").cast("bigint")))
    stacked = stacked.unionByName(dup.select("check_name", F.col("violations").cast("bigint")))
    rank = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    stacked = stacked.orderBy(rank[F.col("check_name")])
    return stacked.select(
        "check_name", F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") > 0).alias("failed"),
    )
