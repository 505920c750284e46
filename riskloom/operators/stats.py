"""Distributed order statistics: exact medians and exact ranks without one big task.

``exact_medians``: an approximate quantile sketch brackets the middle ranks, the
exact count below the bracket is taken, and only the distinct values inside the
narrow bracket (a ~1e-4 share of the column), with their counts, are ranked. If a
sketch ever misses the middle ranks, the bracket is widened and tried again.

``rank_by_hash``: the leading bits of a uniform hash cut the order into buckets of equal
size; bucket counts (a table of buckets x groups rows) turn row numbers within a bucket
into exact ranks per group. A row's bucket depends on the row alone, so the counts hold
however often and wherever the input is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 100_000


def melt(df: DataFrame, columns, name: str = "feature", value: str = "value", dtype: str = "double") -> DataFrame:
    """Long form (feature, value) of the given columns."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name), F.col(c).cast(dtype).alias(value))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select(f"_kv.{name}", f"_kv.{value}")


def exact_medians(df: DataFrame, columns, margin: float = 2.0 / _ACCURACY) -> DataFrame:
    """Exact median (mean of the middle two for even counts) and null count per column.

    Returns (feature, median, null_count, non_null); median is NULL for a column with no
    non-null values. Values inside the bracket are counted per distinct value, so heavy
    ties at the median collapse to one row instead of being gathered one by one.
    ``margin`` is the share of ranks on either side of the middle that the bracket spans.
    """
    long = melt(df, columns)
    sketch = long.groupBy("feature").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.percentile_approx("value", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], _ACCURACY).alias("_b"),
    ).select(
        "feature", "non_null", "null_count",
        F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
    )
    # One row per column: a proven-small side.
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(sketch), "feature")
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    below = joined.groupBy("feature").agg(F.count_if(F.col("value") < F.col("_lo")).alias("_below"))
    counts = joined.where(inside).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    res = sketch.join(below, "feature", "left").withColumn("_below", F.coalesce("_below", F.lit(0)))
    res = res.withColumn("_k_lo", F.floor((F.col("non_null") - 1) / 2) - F.col("_below")).withColumn(
        "_k_hi", F.floor(F.col("non_null") / 2) - F.col("_below")
    )
    located = cum.join(res.select("feature", "_k_lo", "_k_hi"), "feature")
    start, stop = F.col("_before"), F.col("_before") + F.col("_n")
    picks = located.groupBy("feature").agg(
        F.max(F.when((F.col("_k_lo") >= start) & (F.col("_k_lo") < stop), F.col("value"))).alias("_v_lo"),
        F.max(F.when((F.col("_k_hi") >= start) & (F.col("_k_hi") < stop), F.col("value"))).alias("_v_hi"),
    )
    out = res.join(picks, "feature", "left").select(
        "feature", "non_null", "null_count", "_v_lo", "_v_hi"
    )
    # One row per column: the fitted values are a small, bounded result.
    rows = out.collect()
    missed = [r.feature for r in rows if r.non_null > 0 and (r._v_lo is None or r._v_hi is None)]
    # A margin of a half takes in every value, so this ends.
    exact = {r.feature: r.median for r in exact_medians(df, missed, min(0.5, 10 * margin)).collect()} if missed else {}
    result = []
    for r in rows:
        if r.non_null == 0:
            med = None
        elif r.feature in exact:
            med = exact[r.feature]
        else:
            med = (r._v_lo + r._v_hi) / 2.0
        result.append((r.feature, med, int(r.null_count), int(r.non_null)))
    return df.sparkSession.createDataFrame(
        result, "feature string, median double, null_count bigint, non_null bigint"
    )


def rank_by_hash(df: DataFrame, group: str, hashed: str, key: str, bits: int = 10) -> DataFrame:
    """Add ``_rank`` (0-based) = position of each row in its ``group``, ordered by the uniform
    64-bit hash in ``hashed`` and then by ``key``, in 2 ** ``bits`` buckets."""
    placed = df.withColumn("_bucket", F.shiftright(hashed, 64 - bits))
    counts = placed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(group, "_bucket").orderBy(hashed, key)
    # The offsets are at most buckets x groups rows.
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b"))
    return (
        placed.withColumn("_local", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), same)
        .withColumn("_rank", F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset", "_group", "_b")
    )
