"""Group spelling variants: words one edit apart, of which one is far more frequent.

The pairs one edit apart are those that a vocabulary acceptor, a transducer making one edit and
the acceptor again let through. Two such words agree before or after the edit in at least half of
the shorter one. So the acceptor is split by the states it reaches after half a word, read from
either end, and each part is built, minimised and composed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import materialize

SHORTEST = 6  # code points of a word
LEAST = 5  # occurrences of a word
RATIO = 5  # times by which a word's form is more frequent

Acceptor = list[tuple[bool, dict[str, int]]]  # of each state: whether a word may end, and its moves


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Words (word, n) of ``docs`` (text): longest runs of Latin letters, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                lower = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
                runs = pc.split_pattern(pc.replace_substring_regex(lower, "[^a-zÀ-ÿ]+", " "), " ").flatten().dictionary_encode()
                n = np.bincount(runs.indices.to_numpy(), minlength=len(runs.dictionary))
                counted = pa.RecordBatch.from_arrays([runs.dictionary, pa.array(n)], ["word", "n"])
                yield counted.filter(pc.greater_equal(pc.utf8_length(runs.dictionary), shortest))

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def minimal_acceptor(words: list[str]) -> Acceptor:
    """The smallest acceptor of ascending, distinct ``words``. Its last state is the first."""
    states: Acceptor = []
    known: dict[tuple, int] = {}
    path: list[tuple[bool, dict[str, int]]] = [(False, {})]  # states of the last word that can still grow

    def close(depth: int, word: str) -> None:
        while len(path) > depth + 1:
            ends, moves = path.pop()
            state = known.setdefault((ends, *moves.items()), len(states))
            if state == len(states):
                states.append((ends, moves))
            path[-1][1][word[len(path) - 1]] = state

    last = ""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared, last)
        path.extend((False, {}) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    states.append(path[0])
    return states


def common_ends(states: Acceptor, one: int, other: int, not_first: str = "") -> Iterator[str]:
    """What both states accept, but for strings that begin with ``not_first``."""
    waiting = [(one, other, "")]
    while waiting:
        a, b, end = waiting.pop()
        (a_ends, a_moves), (b_ends, b_moves) = states[a], states[b]
        if a_ends and b_ends:
            yield end
        for letter in a_moves.keys() & b_moves.keys():
            if end or letter != not_first:
                waiting.append((a_moves[letter], b_moves[letter], end + letter))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of ``words`` that differ by one letter replaced or left out, once."""
    states = minimal_acceptor(sorted(set(words)))
    edits: dict[int, list[tuple[str, str]]] = {}  # pairs of endings whose first letter is the edit, by state
    waiting = [(len(states) - 1, "")]
    while waiting:
        state, start = waiting.pop()
        moves = states[state][1]
        if state not in edits:
            found = edits[state] = []
            letters = sorted(moves)
            for i, letter in enumerate(letters):
                for other in letters[:i]:
                    found += [(letter + end, other + end) for end in common_ends(states, moves[letter], moves[other])]
                # Of equal neighbours the last is the one left out, so that each pair comes once.
                found += [(letter + end, end) for end in common_ends(states, moves[letter], state, letter)]
        for one, other in edits[state]:
            yield start + one, start + other
        waiting += [(following, start + letter) for letter, following in moves.items()]


def near_words(vocabulary: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Pairs of a ``vocabulary`` (word, n) of distinct words that are one edit apart, in both
    orders: ``word``, ``near`` and ``near_n``. An edit inserts, deletes or replaces one code point."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, backwards, half, members in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = {member["rest"]: member["n"] for member in members}
                for pair in one_edit_pairs(list(counts)):
                    one, other = (half + rest for rest in pair)
                    if min(len(one), len(other)) != size:
                        continue  # both are longer: a pair of another part
                    if backwards:
                        one, other = one[::-1], other[::-1]
                        if one[: len(half)] == other[: len(half)]:
                            continue  # found from the front
                    rows += [(one, other, counts[pair[1]]), (other, one, counts[pair[0]])]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            kinds = (pa.string(), pa.string(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "near", "near_n"])

    length = F.length("word")
    # A word meets those of its own length or one more, and those of one less.
    sizes = F.filter(F.array(length, length - 1), lambda size: size >= shortest)
    read = F.explode(
        F.array(
            F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
            F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")),
        )
    )
    keyed = vocabulary.select("n", F.explode(sizes).alias("size"), "word").select("n", "size", read.alias("read"))
    half = F.floor(F.col("size") / 2).cast("int")
    parts = (
        keyed.select("n", "size", "read.*")
        .groupBy("size", "backwards", F.substring("text", F.lit(1), half).alias("half"))
        .agg(F.collect_list(F.struct(F.substring("text", half + 1, F.length("text")).alias("rest"), "n")).alias("members"))
        .where("size(members) > 1")
    )
    return parts.mapInArrow(run, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of rows (word, form): where following the forms ends. Each round
    doubles the steps taken, so their number is the logarithm of the longest chain."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(following, "root", "left_semi").isEmpty():
            return roots
        joined = roots.join(following, "root", "left")
        roots = materialize(joined.select("word", F.coalesce("next", "root").alias("root")), "spellings")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """The words of ``docs`` (text) and the forms they are variants of.

    Per distinct word of at least ``shortest`` code points and ``least`` occurrences: ``word``;
    ``form``, its most frequent near word (the first in code point order of equal ones), if that
    occurs ``ratio`` times as often, else null; ``root``, the end of the chain of forms, or the
    word itself; ``n``, its occurrences; ``n_near``, its near words; and ``form_n``, the form's
    occurrences. Null and empty texts have no words, repeated rows count each time, and other
    columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, as forms could lead in a circle otherwise")
    vocabulary = materialize(word_counts(docs, shortest).where(F.col("n") >= least), "spellings")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_words(vocabulary, shortest).groupBy("word").agg(F.count("near").alias("n_near"), best)
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n"),
    )
    found = materialize(found, "spellings")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
