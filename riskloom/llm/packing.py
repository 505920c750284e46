"""Pack tokenised documents into training sequences of one fixed length.

Documents are cut into pieces no longer than a sequence. Which pieces share a sequence is
a cutting-stock problem over the histogram of piece lengths, whose size doesn't depend on
the corpus: column generation solves its linear program, with a knapsack over lengths to
price new patterns. Each pattern then takes a run of the pieces of each length, so the
pieces themselves are only ranked and joined, never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import tokenizer_path
from riskloom.llm.token_files import token_arrays
from riskloom.session import materialize, table_path, work_dir

SEQUENCE_TOKENS = 2048
UNITS = 256  # lengths are planned in 256ths of a sequence, rounded up
GAP = 1e-3  # the plan's linear program is solved to within this share of the optimum

PIECES = (
    "task int, size int, place long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
SLOTS = "size int, first_place long, last_place long, first_sequence long, slot int"


def best_pattern(sizes: np.ndarray, worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence: its worth and the count of each size."""
    best, choice = np.zeros(UNITS + 1), np.full(UNITS + 1, -1)
    fits = np.searchsorted(sizes, np.arange(UNITS + 1), side="right")
    for room in range(1, UNITS + 1):
        if fits[room]:
            totals = best[room - sizes[: fits[room]]] + worth[: fits[room]]
            choice[room] = totals.argmax()
            best[room] = totals[choice[room]]
    counts, room = np.zeros(len(sizes)), UNITS
    while room > 0 and choice[room] >= 0:
        counts[choice[room]] += 1
        room -= sizes[choice[room]]
    return best[UNITS], counts


def plan_patterns(sizes: np.ndarray, pieces: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size in one sequence) and how often each is used, which
    together use up ``pieces`` exactly. ``sizes`` ascend, in units."""
    if not len(sizes):
        return []
    patterns = np.diag(UNITS // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(patterns)), pieces / np.diag(patterns)
    while True:
        worth, column = best_pattern(sizes, inverse.sum(axis=0))
        if worth <= 1 + GAP:
            break
        change = inverse @ column
        limits = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaving = int(limits.argmin())
        uses = np.maximum(uses - limits[leaving] * change, 0)
        uses[leaving] = limits[leaving]
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving] = column
    whole = np.floor(uses + 1e-9)
    while (patterns @ whole > pieces + 0.5).any():  # rounding error of a long run of steps
        whole[(patterns * whole).sum(axis=0).argmax()] -= 1
    plan = [(patterns[:, i].astype(int), int(n)) for i, n in enumerate(whole) if n]
    left = np.rint(pieces - patterns @ whole).astype(int)
    while left.any():  # a few pieces of each size: fill one sequence at a time, largest first
        room, taken = UNITS, np.zeros(len(sizes), int)
        for i in range(len(sizes) - 1, -1, -1):
            taken[i] = min(left[i], room // sizes[i])
            room -= taken[i] * sizes[i]
        times = int((left[taken > 0] // taken[taken > 0]).min())
        plan.append((taken, times))
        left -= taken * times
    return plan


def plan_slots(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """Rows of SLOTS: the pieces ranked ``first_place`` to ``last_place`` of a size go, in
    this order, to the sequences from ``first_sequence`` on."""
    sizes = np.array(sorted(histogram), int)
    used, sequence, slots = np.zeros(len(sizes), int), 0, []
    for pattern, times in plan_patterns(sizes, np.array([histogram[s] for s in sizes], float)):
        slot = 0
        for i in np.flatnonzero(pattern)[::-1]:
            for _ in range(pattern[i]):
                slots.append((int(sizes[i]), int(used[i]), int(used[i]) + times - 1, sequence, slot))
                used[i] += times
                slot += 1
        sequence += times
    return slots


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Tokenise and cut. ``place`` numbers the pieces of each size within their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(UNITS + 1, np.int64)
        for batch in batches:
            for first, ids, ends in token_arrays(batch.column(1), tokenizer_file, end_id):
                tokens = np.diff(ends, prepend=0)
                cuts = -(-tokens // SEQUENCE_TOKENS)
                row = np.repeat(np.arange(len(tokens)), cuts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * SEQUENCE_TOKENS
                length = np.minimum(tokens[row] - start, SEQUENCE_TOKENS)
                size = -(-length * UNITS // SEQUENCE_TOKENS)
                order = np.argsort(size, kind="stable")
                count = np.bincount(size, minlength=UNITS + 1)
                place = np.empty(len(size), np.int64)
                place[order] = np.arange(len(size)) - np.repeat(np.cumsum(count) - count, count)
                place += seen[size]
                seen += count
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), task, np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(place),
                        batch.column(0).take(pa.array(row + first)),
                        pa.array(start.astype(np.int64)),
                        pa.array(length.astype(np.int64)),
                        pa.array(tokens[row].astype(np.int64)),
                        pa.Array.from_buffers(
                            pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
                        ),
                    ],
                    ["task", "size", "place", "doc_id", "start", "length", "doc_tokens", "ids"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    Per piece: ``doc_id``; ``start``, the document's ids before it; ``length``; ``ids``
    (little-endian unsigned 32-bit integers) and their checksum ``ids_crc32``;
    ``doc_tokens``, the document's ids with the end id; ``sequence_id``; and ``offset`` in
    the sequence. Each id lies in one piece. A null text is empty and gives its end id.
    Repeated rows and null ids are packed like any others; other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'packing')}/pieces"
    cut = cut_pieces(docs, tokenizer_file, end_id, id_column, text_column)
    cut.withColumn("ids_crc32", F.crc32("ids")).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    by_task = pieces.groupBy("task", "size").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["size"]: r["n"] for r in by_task.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    offsets = materialize(offsets, "packing")  # of known size, so that ids needn't move to join it
    slots = spark.createDataFrame(plan_slots(histogram), SLOTS)  # bounded by the number of sizes

    ranked = pieces.join(offsets, ["task", "size"]).withColumn("place", F.col("place") + F.col("earlier"))
    placed = ranked.join(F.broadcast(slots), "size").where("place between first_place and last_place")
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", F.expr("first_sequence + place - first_place")).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack the whole document table and list where each piece went."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1).drop("ids")
