"""Phrase mining against counts of all word runs."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.phrases import SCORE, TILE, collocations, count_pairs, document_phrases, top_phrases

SCHEMA = "text string, lang string"


def _phrases(rows, least, top):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        of_lang = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            run = re.findall("[^ \t]+", piece)
            words[lang] += len(run)
            of_lang.update(tuple(run[i : i + k]) for k in range(1, 6) for i in range(len(run) - k + 1))
    want = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inner = {
            p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= c[p[i : i + k]]
        }
        found = []
        for p, a in often.items():
            if p not in inner:
                cuts = ((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            want.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(want)


def _rows(found):
    return sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = np.array(["the", "The", "big", "red", "é", "ÉA", "x y", "dog", "a\x00b", "cat", "ran", "'"])
    ends = np.array([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ! ", " "])
    rows = []
    for i in range(200):
        n = int(rng.integers(1, 40))
        body = "".join(np.char.add(words[rng.zipf(1.5, n) % len(words)], ends[rng.integers(0, len(ends), n)]))
        rows.append((body + " new york city hall park" * (i % 3), ("en", "fr", None)[i % 3]))
    rows += [(None, "en"), ("", None), (" \t\n", "xx"), (None, None), ("one two " * 5000, ""), ("a a a a a a a", "de")]
    return rows + rows[:50]


def test_phrases_equal_counts_of_all_word_runs(spark, texts):
    docs = spark.createDataFrame([(*r, 1, "p") for r in texts], SCHEMA + ", n int, phrase string").repartition(3)
    found = collocations(docs, least=4).persist()
    assert _rows(top_phrases(found, 2000)) == _phrases(texts, 4, 2000)
    assert _rows(top_phrases(found, 5)) == _phrases(texts, 4, 5)
    assert collocations(docs.limit(0)).count() == 0


def test_whole_table(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()
    assert _rows(document_phrases(spark, odd_dir)) == _phrases([tuple(r) for r in rows], 100, 2000)


def test_scores_past_64_bits_are_exact(spark):
    big = spark.range(1).select(F.lit(10**15 + 7).alias("a"), F.lit(10**16 + 1).alias("total"), F.lit(10**15 + 9).alias("l"))
    assert big.withColumn("r", F.col("l")).selectExpr(SCORE).first()[0] == 1000 * (10**15 + 7) * (10**16 + 1) // (10**15 + 9) ** 2


def test_pairs_in_filled_and_sparse_tiles():
    rng = np.random.default_rng(0)
    left, right = rng.zipf(1.3, 400_000) % (3 * TILE), rng.zipf(1.3, 400_000) % (3 * TILE)
    pairs, n, place = count_pairs(left, right, 3 * TILE)
    want = Counter((left * 3 * TILE + right).tolist())
    assert dict(zip(pairs.tolist(), n.tolist(), strict=True)) == want
    assert (pairs[place] == left * 3 * TILE + right).all()
    assert len(count_pairs(left[:0], right[:0], 1)[0]) == 0
