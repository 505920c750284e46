"""Remove boilerplate lines: those that a large share of a site's pages carry.

A line is judged by the share of its site's pages that contain it, so a menu entry of a
small site counts as much as that of a large one, and a sentence that happens to stand on
many sites stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize, table_path

BOILERPLATE_RATIO = 0.1  # share of a site's pages from which on a line is boilerplate
LEAST_PAGES = 5  # pages that must carry a line before its share means anything

_PAGE = 0  # stands for the page itself among its lines


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame, site: str, text_column: str, ratio: float = BOILERPLATE_RATIO, least: int = LEAST_PAGES
) -> DataFrame:
    """Per ``site``, the hashes of its boilerplate lines (``lines``). Pages with the same
    text count as one, so that a page copied often doesn't lose its own sentences."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_hash))
    found = pages.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.explode(F.array_append(lines, F.lit(_PAGE).cast("long"))).alias("line")
    )
    counts = found.distinct().groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least)
    counts = materialize(counts, "site_lines")
    totals = counts.where(F.col("line") == _PAGE).select(F.col("site").alias("whole"), F.col("pages").alias("total"))
    often = counts.where(F.col("line") != _PAGE).join(totals, F.col("site").eqNullSafe(F.col("whole")))
    # a site has at most (its lines per page / ratio) such lines
    return often.where(F.col("pages") >= ratio * F.col("total")).groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least: int = LEAST_PAGES,
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of their text, and ``dropped_lines``.

    Every page stays, with all its columns, also when no line is left (an empty text). Lines
    are compared without spaces at their ends; blank lines always stay. A null text stays
    null, and pages without a site form a site of their own. A ``dropped_lines`` column of
    the input is replaced.
    """
    known = materialize(boilerplate_lines(pages, site, text_column, ratio, least), "site_lines")
    known = known.select(F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    # the table's size is known here: Spark broadcasts it if it is small, else it joins by site
    joined = pages.join(known, F.col(site).eqNullSafe(F.col("__site")), "left")
    lines = F.split(F.col(text_column), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("__lines", _line_hash(x)) | (F.trim(x) == ""))
    kept = F.when(F.col("__lines").isNull(), lines).otherwise(kept)
    return (
        joined.withColumn("__kept", kept)
        .withColumn("dropped_lines", F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)))
        .withColumn(text_column, F.array_join("__kept", "\n"))
        .drop("__site", "__lines", "__kept")
    )


def documents_without_boilerplate(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole document table without the lines that its sources repeat on many pages."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    return drop_boilerplate(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
