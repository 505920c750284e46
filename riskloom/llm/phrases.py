"""Find phrases whose words keep together more often than chance would have it.

A block of texts numbers its words in order of their frequency, so the pairs that occur most lie
in few tiles of the table of all pairs. Well filled tiles are counted in plain arrays addressed by
the pair itself, all others by sorting. Each part of all pairs, picked by a hash, is then added up
over the blocks. A phrase of three words is a pair of two overlapping frequent pairs: frequent
pairs are numbered by frequency in turn and counted in the same way, until the phrases have their
full length. No phrase can be frequent unless all its parts are, so none is missed.

Neither the vocabulary nor the phrases have to fit anywhere at once: a task sees a block of texts
with its own words, or one part of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import materialize, table_path

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase
COVERED = 100  # percent of a phrase's occurrences inside a longer one that make it redundant
TOP = 2000  # phrases of each language in the report

BLOCK_BYTES = 16 << 20  # text counted at a time
TILE = 1024  # ids along each side of a tile
FILLED = 1 / 16  # pairs for each cell of a tile from which it is counted by direct address
BUCKETS = 64  # parts of a language that are ranked by themselves before the rest
# In decimals, as these products may pass 64 bits.
SCORE = "(1000 * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(l as decimal(19, 0)) * r)"

PARTS = 2 << 20  # pairs whose totals are found in one go

WORD_BLOCKS = "block long, lang string, n_words long, codes binary, keys array<struct<word: string, n: int>>"
UNIT_BLOCKS = "block long, codes binary, units binary"
PACKED = "part int, block long, pairs binary"
PAIR = ("left", "right", "unit", "n", "first")  # a frequent pair; ``first`` is 1 in one of its blocks


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of the words of all texts in order and the distinct words they stand for. Code -1
    ends a piece: it stands for punctuation, a new line and the end of a text."""
    lower = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")), "\t", " ")
    parts = pc.split_pattern(pc.replace_substring_regex(lower, r"[.,;:!?\n\x0B\x0C\r]", " \n "), " ")
    coded = parts.flatten().dictionary_encode()
    words = coded.dictionary
    is_word = pc.invert(pc.is_in(words, pa.array(["", "\n"])))
    known = is_word.to_numpy(zero_copy_only=False)
    new = np.where(known, np.cumsum(known) - 1, -1).astype(np.int32)
    new[pc.equal(words, "").to_numpy(zero_copy_only=False)] = -2  # between two spaces: nothing
    codes = np.insert(new[coded.indices.to_numpy()], parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py(), -1)
    return without_gaps(codes[codes > -2]), words.filter(is_word)


def without_gaps(codes: np.ndarray) -> np.ndarray:
    """``codes`` with each run of -1 made one."""
    return codes[(codes >= 0) | (np.append(codes[1:], -1) >= 0)]


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts of one language (text, lang): word codes, and each word with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        waiting: dict[str, list[pa.Array]] = {}

        def size(lang: str) -> int:
            return sum(texts.nbytes for texts in waiting[lang])

        def count(lang: str) -> pa.RecordBatch:
            codes, words = split_words(pa.concat_arrays(waiting.pop(lang)))
            n = np.bincount(codes[codes >= 0], minlength=len(words)).astype(np.int32)
            keys = pa.StructArray.from_arrays([words, pa.array(n)], ["word", "n"])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.array([lang]),
                    pa.array([int(n.sum())]),
                    pa.array([packed(codes)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                ],
                ["block", "lang", "n_words", "codes", "keys"],
            )

        for batch in batches:
            for first, texts in text_slices(batch.column(0)):
                langs = batch.column(1).slice(first, len(texts))
                for lang in langs.unique().to_pylist():
                    waiting.setdefault(lang, []).append(texts.filter(pc.equal(langs, lang)))
                while sum(map(size, waiting)) > BLOCK_BYTES:
                    yield count(max(waiting, key=size))
                    block += 1
        for lang in list(waiting):
            yield count(lang)
            block += 1

    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(run, WORD_BLOCKS)


def count_pairs(left: np.ndarray, right: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids below ``ids``, as left * ids + right, how often each occurs, and
    the place of each given pair among them."""
    side = -(-ids // TILE)
    tile = left // TILE * side + right // TILE
    filled = np.flatnonzero(np.bincount(tile, minlength=side * side) >= FILLED * TILE * TILE)
    pairs, counts, place = [], [], np.empty(len(left), np.int64)
    seen, rest = 0, np.ones(len(left), bool)
    for number in filled:
        rows = np.flatnonzero(tile == number)
        n = np.bincount(left[rows] % TILE * TILE + right[rows] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(n)
        place[rows] = seen + (np.cumsum(n > 0) - 1)[left[rows] % TILE * TILE + right[rows] % TILE]
        pairs.append((number // side * TILE + cells // TILE) * ids + number % side * TILE + cells % TILE)
        counts.append(n[cells])
        seen, rest[rows] = seen + len(cells), False
    cells, inverse, n = np.unique(left[rest] * ids + right[rest], return_inverse=True, return_counts=True)
    place[rest] = seen + inverse
    return np.concatenate([*pairs, cells]), np.concatenate([*counts, n]), place


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, after their count. Bytes of equal weight lie together,
    as the high ones hardly differ."""
    planes = np.ascontiguousarray(numbers, "<i8").view("u1").reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), "u1")
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").ravel()


def unit_block(block: int, place: np.ndarray, units: np.ndarray, n: np.ndarray) -> pa.Table:
    """A block whose codes are places in ``units`` (-1 for none), which are put in order of how
    often they occur in all texts (``n``)."""
    order = np.lexsort((units, -n))
    rank = np.full(len(units) + 1, -1)  # place -1 finds the last, which stays -1
    rank[order] = np.arange(len(units))
    columns = [pa.array([block]), pa.array([packed(without_gaps(rank[place]))]), pa.array([packed(units[order])])]
    return pa.table(columns, ["block", "codes", "units"])


def word_units(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """The block of a text whose frequent words are ``known`` (code, unit, n)."""
    codes, of = unpacked(blocks["codes"][0].as_py()), known["code"].to_numpy()
    place = np.full(max(codes.max(initial=0), of.max(initial=0)) + 2, -1)
    place[of] = np.arange(len(of))
    return unit_block(blocks["block"][0].as_py(), place[codes], known["unit"].to_numpy(), known["n"].to_numpy())


def neighbours(codes: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a code and the next one both are units, and their pair as one number."""
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return both, codes[:-1][both] * units + codes[1:][both]


def pair_units(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """The block after one whose frequent pairs lie in ``known`` (pairs)."""
    codes, units = unpacked(blocks["codes"][0].as_py()), unpacked(blocks["units"][0].as_py())
    lists = [unpacked(pairs).reshape(len(PAIR), -1) for pairs in known["pairs"].to_pylist()]
    found = dict(zip(PAIR, np.concatenate(lists, axis=1) if lists else np.zeros((len(PAIR), 0), np.int64), strict=True))
    both, pairs = neighbours(codes, len(units))
    place = np.full(len(both), -1)
    if lists:
        order = np.argsort(units)
        left, right = (order[np.searchsorted(units, found[side], sorter=order)] for side in ("left", "right"))
        wanted = left * len(units) + right
        order = np.argsort(wanted)
        at = order[np.minimum(np.searchsorted(wanted, pairs, sorter=order), len(order) - 1)]
        place[both] = np.where(wanted[at] == pairs, at, -1)
    return unit_block(blocks["block"][0].as_py(), place, found["unit"], found["n"])


def packed_pairs(blocks: DataFrame, parts: int) -> DataFrame:
    """The distinct pairs of neighbouring units of each block and their counts, dealt over
    ``parts`` by a hash of the pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, units = unpacked(row["codes"]), unpacked(row["units"])
                _, pairs = neighbours(codes, len(units))
                if not len(pairs):
                    continue
                pairs, n, _ = count_pairs(pairs // len(units), pairs % len(units), len(units))
                left, right = units[pairs // len(units)], units[pairs % len(units)]
                mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ right.astype(np.uint64)
                part = (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64) % parts
                order = np.lexsort((right, left, part))
                part, left, right, n = part[order], left[order], right[order], n[order]
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                rows = [
                    {
                        "part": int(part[a]),
                        "block": row["block"],
                        "pairs": packed(np.concatenate([np.diff(left[a:b], prepend=0), right[a:b], n[a:b]])),
                    }
                    for a, b in zip(starts, [*starts[1:], len(part)], strict=True)
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("block", pa.int64()), ("pairs", pa.binary())]))

    return blocks.select("block", "codes", "units").mapInArrow(run, PACKED)


def frequent_pairs(packed_rows: DataFrame, least: int) -> DataFrame:
    """For each block and part of the pairs, those with ``least`` occurrences in all blocks."""

    def total(rows: pa.Table) -> pa.Table:
        lists = [unpacked(pairs).reshape(3, -1) for pairs in rows["pairs"].to_pylist()]
        ends = np.cumsum([pairs.shape[1] for pairs in lists])
        left = np.concatenate([pairs[0].cumsum() for pairs in lists])
        right, n = np.concatenate([pairs[1:] for pairs in lists], axis=1)
        rights, place = np.unique(right, return_inverse=True)
        place += np.unique(left, return_inverse=True)[1] * len(rights)
        _, first, place = np.unique(place, return_index=True, return_inverse=True)
        totals = np.zeros(len(first), np.int64)
        np.add.at(totals, place, n)
        kept = np.flatnonzero(totals[place] >= least)
        unit = (int(rows["part"][0].as_py()) << 32) + place[kept]
        pairs = np.stack([left[kept], right[kept], unit, totals[place[kept]], first[place[kept]] == kept])
        ends = np.searchsorted(kept, ends)  # of each block among the kept pairs
        found = [packed(pairs[:, a:b].ravel()) if b > a else None for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.table([rows["block"], pa.array(found, pa.binary())], ["block", "pairs"])

    return packed_rows.groupBy("part").applyInArrow(total, "block long, pairs binary").where("pairs is not null")


def distinct_pairs(known: DataFrame) -> DataFrame:
    """Each of the pairs that ``frequent_pairs`` found, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch.column(0).to_pylist():
                *columns, first = unpacked(pairs).reshape(len(PAIR), -1)
                yield pa.RecordBatch.from_arrays([pa.array(c[first == 1]) for c in columns], list(PAIR[:-1]))

    return known.select("pairs").mapInArrow(run, "left long, right long, unit long, n long")


def frequent_phrases(blocks: DataFrame, words: int, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences in written
    ``blocks`` of so many ``words``: ``lang``, ``phrase`` (words joined by a space), ``size``
    and ``n``."""
    word = Window.partitionBy("lang", "word")
    keys = blocks.select("block", "lang", F.posexplode("keys").alias("code", "key")).select("block", "lang", "code", "key.*")
    keys = keys.withColumn("row", F.monotonically_increasing_id())
    known = keys.withColumns({"total": F.sum("n").over(word), "unit": F.min("row").over(word)}).where(F.col("total") >= least)
    known = materialize(
        known.select("block", "code", "unit", F.col("total").alias("n"), "lang", F.expr("if(row = unit, word, null)").alias("word")),
        "phrases",
    )
    found = known.where("word is not null").select("unit", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n")
    levels = [found.select("lang", "phrase", F.lit(1).alias("size"), "n")]
    following, columns = word_units, ["code", "unit", "n"]
    for size in range(2, longest + 1):
        named = known.select(F.col("block").alias("of_block"), *columns).groupBy("of_block")
        blocks = materialize(blocks.drop("keys").groupBy("block").cogroup(named).applyInArrow(following, UNIT_BLOCKS), "phrases")
        known = materialize(frequent_pairs(packed_pairs(blocks, words // PARTS + 1), least), "phrases")
        first = found.select(F.col("unit").alias("left"), "lang", "phrase")
        second = found.select(F.col("unit").alias("right"), "last")
        phrase = F.concat_ws(" ", "phrase", "last").alias("phrase")
        pairs = distinct_pairs(known).join(first, "left").join(second, "right")
        found = materialize(pairs.select("unit", "lang", phrase, "last", "n"), "phrases")
        levels.append(found.select("lang", "phrase", F.lit(size).alias("size"), "n"))
        following, columns = pair_units, ["pairs"]
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED) -> DataFrame:
    """Phrases of two to ``longest`` words in ``docs`` (text, lang) that occur ``least`` times.

    Per phrase: ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts), ``n`` (words of the language) and ``score``, floor(1000 a n / (l r)): how many
    thousandths of the number expected by chance there are. Of all cuts in two parts the one
    with the lowest score counts, the first of equal ones. Phrases that lie inside a longer one
    in ``covered`` percent of their occurrences are left out.

    Words are parted by spaces and tabs, with A-Z in lower case; no phrase runs over punctuation,
    a new line or the end of a text. Null texts are empty and a null ``lang`` is ``und``. Repeated
    rows count each time; other columns are ignored.
    """
    blocks = materialize(word_blocks(docs), "phrases")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("total"))
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    every = frequent_phrases(blocks, words, longest, least)
    phrases = every.where("size > 1").withColumn("words", F.split("phrase", " "))
    # A phrase in a longer one also lies in one that is longer by a word and at least as frequent.
    inner = phrases.where("size > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"), "n"
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * n"))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        _part(1, F.col("cut")).alias("head"),
        _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"),
    )
    heads = every.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = every.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(F.broadcast(totals), "lang")
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("at")
    )
    return lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def top_phrases(found: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score, with their ``rank``. Parts of a language
    are cut to ``top`` before they meet, so no task gets all its phrases."""
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))).orderBy(*best)
    first = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return first.withColumn("rank", rank).where(F.col("rank") <= top)


def document_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The strongest phrases of each language of the whole document table."""
    found = top_phrases(collocations(spark.read.parquet(table_path(table_dir, "documents"))))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
