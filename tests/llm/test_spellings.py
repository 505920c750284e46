"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from riskloom.llm.spellings import minimal_acceptor, one_edit_pairs, spelling_variants


def _near(a, b):
    """Whether one edit turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _variants(texts, least=5, ratio=5):
    runs = (re.sub("[A-Z]+", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {word: count for word, count in Counter(runs).items() if count >= least and len(word) >= 6}
    near = {word: [other for other in n if _near(word, other)] for word in n}
    best = {word: min(others, key=lambda o: (-n[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= ratio * n[word]}
    want = []
    for word in n:
        root = word
        while root in form:
            root = form[root]
        want.append((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return sorted(want)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for word in ("although", "résumé", "Über-ÜBERALL", "keeper", "aaaaaa", "abababab", "misspelling"):
        texts += [f"{word} x{word} 1{word}2 "] * 60
        for _ in range(25):
            at, letter = rng.randrange(len(word)), rng.choice("abeéÉ")
            changed = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            texts += [f"{changed}, {changed}."] * rng.randrange(1, 9)
    texts += [f"chain{'x' * i}" for i in range(1, 6) for _ in range(6 * 5**i)]  # each form is a variant of the next
    texts += ["z" * 3000 + " " + "z" * 3001] * 5 + [None, "", "12 -- ×÷ ñ"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string").repartition(5)
    got = sorted(tuple(r) for r in spelling_variants(docs).collect())
    assert got == _variants(texts)
    assert dict((r[0], r[2]) for r in got)["chainx"] == "chainxxxxx"
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = sorted(tuple(r)[:1] + tuple(r)[3:4] for r in spelling_variants(docs).collect())
    runs = Counter(w for r in docs.select("text").collect() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    assert got == sorted((w, n) for w, n in runs.items() if n >= 5 and len(w) >= 6)


def test_each_pair_comes_once():
    words = ["".join(letters) for size in range(5) for letters in product("ab", repeat=size)]
    pairs = list(one_edit_pairs(words))
    want = {frozenset((a, b)) for a in words for b in words if _near(a, b)}
    assert len(pairs) == len(want) and {frozenset(pair) for pair in pairs} == want


def test_acceptor_is_minimal():
    states = minimal_acceptor(["tap", "taps", "top", "tops"])
    assert len(states) == 5  # start, t, ta or to, tap or top, taps or tops
