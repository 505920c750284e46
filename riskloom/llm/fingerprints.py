"""Document fingerprints that survive edits (MinHash over a band of document frequency).

Words that nearly every document has, or hardly any other has, say little about what a
document is a copy of. A fingerprint is made of the terms in between, by their document
frequency over the whole corpus. Each of SIGNATURES parts puts these terms in a random
order of its own and keeps the hash of the document's first one. The share of equal parts
estimates the share of terms that two documents have in common, so an edit changes some
parts but not all, however long the document is. Equal fingerprints mean much the same
terms, not the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import materialize, table_path

LEAST_SHARE, MOST_SHARE = 0.001, 0.2  # band of document frequency, as shares of all documents
TERMS = 1 << 20  # words are hashed to so many terms, which bounds the lexicon
SIGNATURES = 24
ID_RANGE = 4096  # document ids whose texts are put in order together


def terms(text: Column) -> Column:
    """Distinct terms of a text in ascending order."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(TERMS)))))


def band_lexicon(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Terms within the band as a bit set of TERMS bits in 32-bit words."""
    total = docs.count()
    found = docs.select(F.explode(terms(F.col(text_column))).alias("term")).groupBy("term").count()
    inside = found.where(F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
    bits = inside.groupBy((F.col("term") / 32).cast("int").alias("word")).agg(
        F.expr("sum(shiftleft(1L, term % 32)) bits")
    )
    words = [0] * (TERMS // 32)
    for row in bits.collect():  # at most TERMS / 32 rows
        words[row["word"]] = row["bits"]
    return words


def signatures(text: Column, lexicon: list[int]) -> Column:
    """The parts of a text's fingerprint. A text without terms of the lexicon uses all its
    terms; one without words has null parts."""
    table = F.from_json(F.lit(str(lexicon)), "array<bigint>")

    def known(found: Column) -> Column:
        return F.filter(found, lambda t: F.getbit(F.get(table, F.shiftright(t, 5)), t % 32) == 1)

    def parts(found: Column) -> Column:
        orders = [F.transform(found, lambda t: F.xxhash64(t, F.lit(number))) for number in range(SIGNATURES)]
        return F.array(*map(F.array_min, orders))

    both = F.transform(F.array(terms(text)), lambda found: F.array(known(found), found))[0]
    chosen = F.filter(both, lambda found: F.size(found) > 0)
    return F.get(F.transform(F.slice(chosen, 1, 1), parts), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal parts of two fingerprints; 0 if either has none."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.coalesce(F.size(equal) / SIGNATURES, F.lit(0.0))


def as_text(parts: Column) -> Column:
    """A fingerprint as hexadecimal text; empty if it has no parts."""
    return F.coalesce(F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""), F.lit(""))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document with the next smaller ``doc_id``; after the
    smallest id comes the largest.

    Ids are put in order in ranges of ID_RANGE. The largest of a range also goes to the range
    above it, as the last one there, so no task needs more than one range."""
    own = F.floor(F.col("doc_id") / ID_RANGE)
    ranges = docs.groupBy(own.alias("range")).agg(F.max("doc_id").alias("largest"))
    around = Window.orderBy("range")  # one row for each ID_RANGE ids
    above = F.coalesce(F.lead("range").over(around), F.min("range").over(around))
    visits = materialize(ranges.select(F.col("largest").alias("doc_id"), above.alias("above")), "fingerprints")
    placed = docs.join(visits, "doc_id", "left")
    stays = F.struct(own.alias("range"), F.lit(False).alias("visits"))
    goes = F.struct(F.col("above").alias("range"), F.lit(True).alias("visits"))
    placed = placed.withColumn("at", F.explode(F.when(F.col("above").isNull(), F.array(stays)).otherwise(F.array(stays, goes))))
    order = Window.partitionBy("at.range").orderBy("at.visits", F.desc("doc_id"))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("not at.visits").drop("at", "above")


def edited_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of the whole document table, and how they hold up: each document is also
    fingerprinted with its last third replaced by the start of the next document."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = band_lexicon(docs)
    signed = with_next(docs.withColumn("parts", signatures(F.col("text"), lexicon)), ["text", "parts"])
    signed = signed.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third)
    )
    edited = signed.withColumn("edited", edited).withColumn("edited_parts", signatures(F.col("edited"), lexicon))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )
