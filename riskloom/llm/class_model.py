"""Class-based bigram language model (Brown et al.): train on some documents, score all.

The probability of a word is that of its class after the class before, times that of the
word within its class. Frequent words are clustered one by one, the more of them the larger
the vocabulary, and all others by their ending, so that a word never seen in training has a
class too. The exchange algorithm moves such a unit to the class where the corpus becomes
most likely: first the most frequent ones after one another, then, from the classes found,
all of them in parallel, by their transitions from and to each class.

Texts are kept as blocks of word codes. Word counts are looked up by a join of the distinct
words of each block, so neither the vocabulary nor the corpus has to fit anywhere at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import materialize, table_path, work_dir

FIRST = 1000  # words from which the first classes are made, with the endings
SINGLE = 8.0  # words clustered by themselves, as a multiple of the vocabulary's square root
ENDINGS = 509  # groups of endings for all other words
CLASSES = 48
SWEEPS = 8  # passes over the first units, each moved after the other
PARALLEL_SWEEPS = 4  # passes over all units, half of which move in each
DISCOUNT = 0.75  # taken from each word's count and left to unseen words of its class
PRIOR = 5.0  # weight of the class frequencies among the transitions of a class

BLOCKS = "block long, doc_ids binary, learn binary, codes binary, words binary, endings binary, counts binary"


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents (doc_id, text, learn): word codes, with an end code after each text,
    and for each code the word's hash, its ending and its count in documents to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
                coded = split.flatten().dictionary_encode()
                distinct = coded.dictionary
                codes = coded.indices.to_numpy().astype(np.int32)
                filled = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else codes > 0
                ends = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
                learn = pc.fill_null(batch.column(2).slice(first, len(texts)), False).to_numpy(zero_copy_only=False)
                codes = np.insert(codes[filled], ends, len(distinct))
                learnt = np.repeat(learn, np.diff(ends, prepend=0) + 1)
                hashes, endings = (
                    pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
                    if len(distinct)
                    else np.zeros(0, np.uint64)
                    for words in (distinct, pc.utf8_slice_codeunits(distinct, -2))
                )
                row = {
                    "block": block,
                    "doc_ids": batch.column(0).slice(first, len(texts)).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                    "learn": learn.astype("u1").tobytes(),
                    "codes": codes.astype("<i4").tobytes(),
                    "words": hashes.tobytes(),
                    "endings": (endings % np.uint64(ENDINGS)).astype("<i2").tobytes(),
                    "counts": np.bincount(codes[learnt], minlength=len(distinct) + 1)[:-1].astype("<i4").tobytes(),
                }
                block += 1
                yield pa.RecordBatch.from_pylist([row])

    return docs.where("doc_id is not null").select("doc_id", "text", "learn").mapInArrow(run, BLOCKS)


def block_words(blocks: DataFrame, without: np.ndarray | None = None) -> DataFrame:
    """Rows (word, block, code, n) of the distinct words of each block but those of ``without``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], "<i8"), np.frombuffer(row["counts"], "<i4")
                codes = np.arange(len(words), dtype=np.int32)
                if without is not None:
                    codes = codes[~np.isin(words, without)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(words[codes]),
                        pa.array(np.full(len(codes), row["block"])),
                        pa.array(codes),
                        pa.array(counts[codes]),
                    ],
                    ["word", "block", "code", "n"],
                )

    return blocks.select("block", "words", "counts").mapInArrow(run, "word long, block long, code int, n int")


def units_of(words: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Unit of each code of a block: its place in ``frequent``, ascending word hashes, or after
    those its ending. The last unit stands for the end of a text."""
    place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
    known = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
    return np.append(np.where(known, place, len(frequent) + endings.astype(np.int64)), len(frequent) + ENDINGS)


def word_endings(blocks: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The ending of each frequent word, by its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.full(len(frequent) + 1, -1)
        for batch in batches:
            for row in batch.to_pylist():
                endings = np.frombuffer(row["endings"], "<i2")
                units = units_of(np.frombuffer(row["words"], "<i8"), endings, frequent)[:-1]
                found[np.minimum(units, len(frequent))] = endings
        places = np.flatnonzero(found[:-1] >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], ["place", "ending"])

    return blocks.select("words", "endings").mapInArrow(run, "place long, ending long").distinct()


def learnt_units(row: dict, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units before and at each token of a block's documents to learn from."""
    codes = np.frombuffer(row["codes"], "<i4")
    unit = units_of(np.frombuffer(row["words"], "<i8"), np.frombuffer(row["endings"], "<i2"), frequent)[codes]
    end = codes == len(row["words"]) // 8
    learnt = np.frombuffer(row["learn"], "u1").astype(bool)[np.cumsum(end) - end]
    return np.concatenate([[len(frequent) + ENDINGS], unit[:-1]])[learnt], unit[learnt]


def unit_bigrams(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other in the documents to learn from."""
    units = len(frequent) + ENDINGS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                before, unit = learnt_units(row, frequent)
                total += np.bincount(before * units + unit, minlength=units * units)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = blocks.select("learn", "codes", "words", "endings").mapInArrow(run, "cell long, n long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most (FIRST + ENDINGS + 1)^2 rows
    counts = np.zeros(units * units)
    counts[found["cell"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(units, units)


def weigh(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(pairs: np.ndarray, after: np.ndarray, before: np.ndarray, own: float, closed: np.ndarray | None = None) -> int:
    """The class in which a unit makes the corpus most likely. ``pairs`` counts transitions
    between classes without the unit, ``after`` and ``before`` those from and to it by class,
    and ``own`` those from it to itself. The last class is kept for the end of a text, and
    no unit may enter a class that is ``closed``."""
    row, column = weigh(pairs + after) - weigh(pairs), weigh(pairs + before[:, None]) - weigh(pairs)
    inner = np.diag(pairs)
    gain = row.sum(axis=1) - np.diag(row) + column.sum(axis=0) - np.diag(column)
    gain += weigh(inner + after + before + own) - weigh(inner)
    for size, more in ((pairs.sum(axis=1), after.sum() + own), (pairs.sum(axis=0), before.sum() + own)):
        gain -= weigh(size + more) - weigh(size)
    if closed is not None:
        gain[closed] = -np.inf
    return int(gain[:-1].argmax())


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit. The last unit, the end of a text, has the last class to itself."""
    units = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    order = order[order != units - 1]
    of = np.zeros(units, np.int64)
    of[order] = np.arange(units - 1) % (classes - 1)
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    pairs = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for u in order:
            after, before, own = bigrams[u] @ member, bigrams[:, u] @ member, bigrams[u, u]
            if not after.any() and not before.any():
                continue
            old = of[u]
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            new = best_class(pairs, after, before, own)
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
            member[u, old], member[u, new], of[u] = 0, 1, new
            moved |= new != old
        if not moved:
            break
    return of


def class_transitions(blocks: DataFrame, frequent: np.ndarray, of: np.ndarray, half: int | None = None) -> DataFrame:
    """Rows (unit, cell, n) over the documents to learn from. Row -1 counts the transitions
    between classes, in cell first * CLASSES + second. With ``half`` 0 or 1, every second unit
    has its own rows: transitions to each class, then from each, then to itself."""
    cells, end = 2 * CLASSES + 1, len(frequent) + ENDINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = np.zeros(CLASSES * CLASSES, np.int64)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                before, unit = learnt_units(row, frequent)
                between += np.bincount(of[before] * CLASSES + of[unit], minlength=len(between))
                if half is None:
                    continue
                first, second = ((x % 2 == half) & (x != end) for x in (before, unit))
                same = before[first & (before == unit)]
                found = [before[first] * cells + of[unit[first]], unit[second] * cells + CLASSES + of[before[second]], same * cells + cells - 1]
                more, n = np.unique(np.concatenate(found), return_counts=True)
                keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        pairs = np.flatnonzero(between)
        units = np.concatenate([np.full(len(pairs), -1), keys // cells]).astype(np.int32)
        places = np.concatenate([pairs, keys % cells]).astype(np.int32)
        for at in range(0, len(units), 1 << 20):
            part = slice(at, at + (1 << 20))
            arrays = [pa.array(units[part]), pa.array(places[part]), pa.array(np.concatenate([between[pairs], counts])[part])]
            yield pa.RecordBatch.from_arrays(arrays, ["unit", "cell", "n"])

    found = blocks.select("learn", "codes", "words", "endings").mapInArrow(run, "unit int, cell int, n long")
    return found.groupBy("unit", "cell").agg(F.sum("n").alias("n"))


def class_pairs(transitions: DataFrame) -> np.ndarray:
    """The transitions between classes as a matrix."""
    pairs = np.zeros(CLASSES * CLASSES)
    for r in transitions.where("unit = -1").collect():  # at most CLASSES^2 rows
        pairs[r["cell"]] = r["n"]
    return pairs.reshape(CLASSES, CLASSES)


def exchange_in_parallel(blocks: DataFrame, frequent: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Classes after every second unit has moved, then every other, and so on. Each looks for its
    best class while all others stay in theirs; moving half at a time keeps them from swapping.
    Empty classes stay so, as unlike units that move at once would meet there."""
    for sweep in range(PARALLEL_SWEEPS):
        transitions = materialize(class_transitions(blocks, frequent, of, sweep % 2), "class_model")
        pairs = class_pairs(transitions)

        def choose(batches: Iterator[pd.DataFrame], pairs: np.ndarray = pairs, of: np.ndarray = of) -> Iterator[pd.DataFrame]:
            empty = pairs.sum(axis=0) + pairs.sum(axis=1) == 0
            for batch in batches:
                new = []
                for unit, places, n in zip(batch["unit"], batch["cells"], batch["counts"], strict=True):
                    cells, old = np.zeros(2 * CLASSES + 1), of[unit]
                    cells[places] = n
                    after, before, own = cells[:CLASSES], cells[CLASSES:-1], cells[-1]
                    after[old] -= own
                    before[old] -= own
                    others = pairs.copy()
                    others[old] -= after
                    others[:, old] -= before
                    others[old, old] -= own
                    new.append(best_class(others, after, before, own, empty))
                yield pd.DataFrame({"unit": batch["unit"], "class": new})

        # both lists come from the same rows and so have the same order
        by_unit = transitions.where("unit >= 0").groupBy("unit")
        by_unit = by_unit.agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts"))
        moved = by_unit.mapInPandas(choose, "unit int, class int").toPandas()  # one row per unit
        of = of.copy()
        of[moved["unit"].to_numpy(int)] = moved["class"]
    return of


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text, learn) with ``learn`` set and score all.

    Per row: ``doc_id``; ``n_tokens``, words and one end; ``n_known``, those seen in training;
    ``train_tokens``; ``base_score``, log10 probability by word frequencies with one added to
    each count; and ``score``, that by the class model. Words are split at ASCII white space,
    with A-Z in lower case. Null texts have only an end. A null ``learn`` is false. Rows without
    an id are left out. Without anything to learn from, both models know no word.
    """
    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession, 'class_model')}/blocks"
    text_blocks(docs).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    vocabulary = block_words(blocks).where("n > 0").groupBy("word").agg(F.sum("n").alias("total"))
    vocabulary = materialize(vocabulary, "class_model")
    types = vocabulary.count()
    # the square root bounds what the driver and each task hold: 1 MB for 250 million words
    top = vocabulary.orderBy(F.desc("total"), "word").limit(max(FIRST, int(SINGLE * types**0.5))).toPandas()
    first = np.sort(top["word"].to_numpy(np.int64)[:FIRST])
    top = top.sort_values("word")
    frequent, totals = top["word"].to_numpy(np.int64), top["total"].to_numpy(np.int64)
    of = exchange_classes(unit_bigrams(blocks, first))
    endings = word_endings(blocks, frequent).toPandas()  # one row per frequent word
    start = np.zeros(len(frequent), np.int64)
    start[endings["place"].to_numpy(int)] = of[len(first) + endings["ending"].to_numpy(int)]
    start[np.searchsorted(frequent, first)] = of[: len(first)]
    of = exchange_in_parallel(blocks, frequent, np.concatenate([start, of[len(first) :]]))
    follows = class_pairs(class_transitions(blocks, frequent, of))
    share = (follows.sum(axis=0) + 1) / (follows.sum() + CLASSES)
    moves = np.log10((follows + PRIOR * share) / (follows.sum(axis=1, keepdims=True) + PRIOR))
    tokens, texts = follows.sum(axis=0), follows[:, -1].sum()
    n, v = int(tokens.sum()), types + int(texts > 0)

    def class_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, endings = np.frombuffer(row["words"], "<i8"), np.frombuffer(row["endings"], "<i2")
                seen = np.frombuffer(row["counts"], "<i4") > 0
                unit = units_of(hashes, endings, frequent)[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[seen]), pa.array(of[unit[seen]])], ["word", "class"])

    typed = blocks.select("words", "endings", "counts").mapInArrow(class_types, "word long, class long")
    kinds = np.zeros(CLASSES)
    for r in typed.groupBy("class").agg(F.approx_count_distinct("word", 0.01).alias("types")).collect():
        kinds[r["class"]] = r["types"]
    unseen = np.log10(np.maximum(DISCOUNT * kinds, 0.5) / np.maximum(tokens, 1))

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks with the class of each code, and the totals of frequent words, in place of hashes."""
        for batch in batches:
            for row in batch.to_pylist():
                unit = units_of(np.frombuffer(row.pop("words"), "<i8"), np.frombuffer(row.pop("endings"), "<i2"), frequent)
                row["classes"] = of[unit].astype("u1").tobytes()
                row["totals"] = np.append(totals, 0)[np.minimum(unit[:-1], len(totals))].astype("<i8").tobytes()
                yield pa.RecordBatch.from_pylist([row])

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        codes, group = np.frombuffer(row["codes"], "<i4"), np.frombuffer(row["classes"], "u1").astype(int)
        count = np.append(np.frombuffer(row["counts"], "<i4"), texts).astype(float)
        count[counts["code"].to_numpy(int)] = counts["total"]
        count[:-1] = np.maximum(count[:-1], np.frombuffer(row["totals"], "<i8"))
        within = np.log10(np.maximum(count - DISCOUNT, DISCOUNT / 4) / np.maximum(tokens[group], 1))
        within = np.where(count > 0, within, unseen[group])
        within[-1] = 0
        base = np.log10((count + 1) / (n + v + 1))
        path = group[codes]
        model = within[codes] + moves[np.concatenate([[CLASSES - 1], path[:-1]]), path]
        ends = np.flatnonzero(codes == len(group) - 1)
        starts = np.concatenate([[0], ends[:-1] + 1])
        return pd.DataFrame(
            {
                "doc_id": np.frombuffer(row["doc_ids"], "<i8"),
                "n_tokens": ends - starts + 1,
                "n_known": np.add.reduceat((count > 0)[codes].astype(np.int64), starts),
                "train_tokens": n,
                "base_score": np.add.reduceat(base[codes], starts),
                "score": np.add.reduceat(model, starts),
            }
        )

    # a block knows the totals of frequent words, and of those that no other block has learnt from
    asked = block_words(blocks, frequent).join(vocabulary, "word").where("total <> n").select("block", "code", "total")
    classed = blocks.select("block", "doc_ids", "codes", "words", "endings", "counts").mapInArrow(
        classes, "block long, doc_ids binary, codes binary, counts binary, classes binary, totals binary"
    )
    cells = classed.groupBy("block").cogroup(asked.groupBy("block"))
    return cells.applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihood(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the whole document table with a model trained on six sevenths of it. The rest, by
    a checksum of the document id, is held out to judge the model by."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(docs.withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
