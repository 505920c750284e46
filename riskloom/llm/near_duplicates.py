"""Groups of near-duplicate documents: word-pair sets with a Jaccard likeness of 0.8 or more.

1. Documents with equal sets are one from the start, however many there are.
2. A bottom-k sketch keeps the k smallest hashes of a set. Two sets with a likeness of 0.8
   keep, somewhere, the same two values in a row, except in about 1 of 10^9 cases.
   Inverted lists of such neighbours bring together the sets that may be alike.
3. Each list has a hub, the member that shares most with others (the original that others
   were edited from). Members are estimated against the hub on the sketch of the union. Those
   that aren't alike it become hubs in turn, until every member has been compared.
4. Exact likeness on full sets confirms links to the hub. Only what isn't linked to it is
   compared with the rest, so a large group of copies costs one comparison each.
5. Linked sets join into components by passing on the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import materialize, table_path

RETAINED = 32  # hashes kept per sketch
LEAST_ESTIMATE = 0.5  # pairs estimated below this aren't compared in full
BLOCK = 512  # sets compared in one task at a time
BROADCAST_IDS = 1_000_000  # up to so many ids go to all executors, so that texts needn't move

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], np.uint64)


def pair_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the ascending distinct hashes of its word pairs; of its only word, if it has
    one. Words are separated by ASCII white space, with A-Z in lower case."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy()
    filled = np.array([w != "" for w in distinct], bool)[codes]  # white space at an end leaves an empty word
    ends = np.concatenate([[0], np.cumsum(filled)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    word = hashes[codes[filled]]
    pair = (word[:-1] * _MIX[0] + word[1:]) * _MIX[1]
    pair = ((pair ^ (pair >> np.uint64(32))) * _MIX[2]).view(np.int64)
    return [
        np.unique(pair[a : b - 1]) if b - a > 1 else word[a:b].view(np.int64)
        for a, b in zip(ends, ends[1:], strict=False)
    ]


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: set size, a digest of the set (null if empty) and its smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = pair_sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]),
                        pa.array([s[:RETAINED] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "sketch"],
                )

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def hub_pairs(sets: DataFrame) -> DataFrame:
    """``hub`` and ``doc_id`` of sets (doc_id, sketch) that share a list and look alike."""
    neighbours = "transform(sequence(1, size(sketch) - 1), i -> xxhash64(sketch[i - 1], sketch[i]))"
    postings = sets.where("size(sketch) > 1").select("doc_id", F.explode(F.expr(neighbours)).alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(postings.join(lists, "key"), "near_duplicates")
    weight = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = (
        shared.join(weight, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("weight", F.negative("doc_id").alias("first"))).alias("top"))
        .select("key", F.negative("top.first").alias("hub"))
    )
    pairs = shared.join(hubs, "key").where("doc_id <> hub").select("hub", "doc_id").distinct()
    of_hub = sets.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("other"))
    union = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, RETAINED)
    both = F.size(F.array_intersect(F.array_intersect(union, "sketch"), "other"))
    alike = both >= LEAST_ESTIMATE * F.size(union)
    judged = pairs.join(sets, "doc_id").join(of_hub, "hub").select("hub", "doc_id", "sketch", alike.alias("alike"))
    judged = materialize(judged, "near_duplicates")
    return judged.where("alike").select("hub", "doc_id").union(further_pairs(judged)).distinct()


def further_pairs(judged: DataFrame) -> DataFrame:
    """``hub`` and ``doc_id`` of sets that look alike, where the new hub is a member that wasn't
    alike the hub of its group, and the other any member of that group."""
    sizes = judged.groupBy("hub").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("alike")) / BLOCK).cast("int").alias("parts"),
        F.count("*").alias("members"),
    )
    groups = judged.join(sizes.where("parts > 0 and members > 1"), "hub")
    part, block = (F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int") for n in ("parts", "blocks"))
    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "blocks"))
    columns = ["hub", "part", "block", "doc_id", "sketch"]
    rest = groups.where("not alike").withColumn("part", part).withColumn("block", every_block).select(columns)
    rest = rest.toDF(*columns)  # columns of its own, as both sides come from one table
    members = groups.withColumn("block", block).withColumn("part", every_part).select(columns)
    cells = rest.groupBy("hub", "part", "block").cogroup(members.groupBy("hub", "part", "block"))
    return cells.applyInPandas(hubs_in_turn, "hub long, doc_id long")


class SetIndex:
    """Exact overlaps of one set with many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def shared(self, one: np.ndarray) -> np.ndarray:
        """How many values each set has in common with ``one``."""
        start = np.searchsorted(self.values, one, "left")
        count = np.searchsorted(self.values, one, "right") - start
        hits = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owners[hits], minlength=len(self.sizes))

    def alike(self, one: np.ndarray) -> np.ndarray:
        """Which sets have a Jaccard likeness of at least 0.8 with ``one``."""
        both = self.shared(one)
        return 100 * both >= 80 * (self.sizes + len(one) - both)


def estimates(one: np.ndarray, sketches: list[np.ndarray], index: SetIndex) -> np.ndarray:
    """Estimated likeness of a sketch with each of those indexed; 0 if below LEAST_ESTIMATE."""
    found = np.zeros(len(sketches))
    for i in np.flatnonzero(index.shared(one) >= LEAST_ESTIMATE * np.maximum(index.sizes, len(one))):
        values, times = np.unique(np.concatenate([one, sketches[i]]), return_counts=True)
        found[i] = (times[:RETAINED] == 2).mean()
    return np.where(found >= LEAST_ESTIMATE, found, 0)


def hubs_in_turn(rest: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Members that look alike each of ``rest``. One of ``rest`` that is a near duplicate of a
    hub before it is left to that hub, so that a large group of copies has few hubs."""
    pairs = []
    if len(rest) and len(members):
        rest = rest.sort_values("doc_id")
        asked, others = list(rest["sketch"]), list(members["sketch"])
        among, index = SetIndex(asked), SetIndex(others)
        ids, left = members["doc_id"].to_numpy(), np.ones(len(asked), bool)
        for i, hub in enumerate(rest["doc_id"]):
            if left[i]:
                left &= estimates(asked[i], asked, among) < 0.8
                pairs += [(hub, other) for other in ids[estimates(asked[i], others, index) > 0] if other != hub]
    return pd.DataFrame(pairs, columns=["hub", "doc_id"]).astype("int64")


def compare_with_hub(cell: pd.DataFrame) -> pd.DataFrame:
    """Links within a block of a hub's members, as few as connect them. In a group of several
    blocks, members not linked to the hub come out with a null ``other``."""
    cell = cell.drop_duplicates("doc_id").sort_values("doc_id", key=lambda x: x != cell["hub"].iloc[0], kind="stable")
    ids, sets = cell["doc_id"].to_numpy(), [np.frombuffer(s, np.int64) for s in cell["pairs"]]
    index = SetIndex(sets)
    linked = index.alike(sets[0])
    linked[0] = True
    links = [(ids[i], ids[0]) for i in np.flatnonzero(linked)[1:]]
    rest = np.flatnonzero(~linked)
    if cell["blocks"].iloc[0] > 1:
        links += [(ids[i], None) for i in rest]
    else:
        group = np.where(linked, 0, np.arange(len(ids)))
        for i in rest:
            for g in np.setdiff1d(group[index.alike(sets[i])], group[i]):
                links.append((ids[i], ids[np.flatnonzero(group == g)[0]]))
                group[group == g] = group[i]
    out = pd.DataFrame(links, columns=["doc_id", "other"]).astype({"doc_id": "int64", "other": "Int64"})
    return out.assign(hub=cell["hub"].iloc[0])


def compare_rest(key: tuple, rest: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links of a block of members that the hub didn't link with a block of all members."""
    links = []
    if len(rest) and len(members):
        ids, index = members["doc_id"].to_numpy(), SetIndex([np.frombuffer(s, np.int64) for s in members["pairs"]])
        for doc, pairs in zip(rest["doc_id"], rest["pairs"], strict=True):
            links += [(doc, other) for other in ids[index.alike(np.frombuffer(pairs, np.int64))] if other != doc]
    return pd.DataFrame(links, columns=["doc_id", "other"]).astype("int64")


def with_pair_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the full set of each, ``pairs``, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = pa.array([s.tobytes() for s in pair_sets(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), sets], ["doc_id", "pairs"])

    wanted = materialize(members.select("doc_id").distinct(), "near_duplicates")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(run, "doc_id long, pairs binary")
    return members.join(sets, "doc_id")


def exact_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links (doc_id, other) that connect all members of each hub's group that are alike.

    Full sets are large, so they are sent to their groups without being written in between.
    Only groups of several blocks may need theirs again, which are then made anew."""
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = pairs.union(pairs.select("hub", F.col("hub").alias("doc_id")).distinct()).join(blocks, "hub")
    own_block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(F.when(F.col("hub") == F.col("doc_id"), every_block).otherwise(F.array(own_block)))
    full = with_pair_sets(docs, members).withColumn("block", block)
    found = full.groupBy("hub", "block").applyInPandas(compare_with_hub, "doc_id long, other long, hub long")
    found = materialize(found, "near_duplicates")
    links = found.where("other is not null").select("doc_id", "other")
    rest = found.where("other is null").select("hub", "doc_id")
    if rest.isEmpty():
        return links
    large = members.where("blocks > 1 and doc_id <> hub").join(rest.select("hub").distinct(), "hub", "left_semi")
    large = materialize(with_pair_sets(docs, large).withColumn("block", own_block), "near_duplicates")
    rest = large.join(rest, ["hub", "doc_id"], "left_semi")
    parts = rest.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    rest = rest.join(parts, "hub").withColumn("part", F.pmod(F.hash("doc_id"), F.col("parts")))
    rest = rest.withColumn("block", F.explode(every_block)).select("hub", "part", "block", "doc_id", "pairs")
    rest = rest.toDF(*rest.columns)  # columns of its own, as both sides come from one table
    large = large.join(parts, "hub").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    large = large.select("hub", "part", "block", "doc_id", "pairs")
    cells = rest.groupBy("hub", "part", "block").cogroup(large.groupBy("hub", "part", "block"))
    return links.union(cells.applyInPandas(compare_rest, "doc_id long, other long"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id it is connected to, ``component_id``, for all linked ids.

    Every round, each id tells its neighbours the smallest id it knows, once to the larger
    and once to the smaller ones, until all point to the smallest of their component. The
    number of rounds grows with the logarithm of the longest chain."""
    edges = materialize(links.selectExpr("greatest(doc_id, other) a", "least(doc_id, other) b").distinct(), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
        stars = materialize(stars, "components")
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        joined = stars.join(least, "a")
        new = joined.selectExpr("b a", "m b").where("a <> b").union(least.selectExpr("a", "m b")).distinct()
        new = materialize(new, "components")
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        edges = new


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct word pairs), ``component_id``
    (smallest id among the documents it is connected to) and ``kept`` (whether it is that one).

    Null texts and texts without words have no pairs and are alone. Rows with the same id are
    one document with several texts. Rows without an id are left out; other columns ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.where("doc_id is not null")
    signed = materialize(sketches(docs), "near_duplicates")
    equal = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.any_value("sketch").alias("sketch")
    )
    equal = materialize(equal, "near_duplicates")
    pairs = materialize(hub_pairs(equal.select(F.col("first").alias("doc_id"), "sketch")), "near_duplicates")
    joined = components(exact_links(docs, pairs)).withColumnRenamed("doc_id", "first")
    groups = equal.select("digest", "first").join(joined, "first", "left")
    groups = groups.select("digest", F.coalesce("component_id", "first").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicates(spark.read.parquet(table_path(table_dir, "documents")))
