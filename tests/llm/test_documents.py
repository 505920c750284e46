"""Duplicates, boilerplate lines, fingerprints and licences against plain statements of them."""

import hashlib
import re

from pyspark.sql import functions as F

from riskloom.llm import fingerprints, near_duplicates
from riskloom.llm.licenses import PHRASES, document_licences, licence_spans
from riskloom.llm.near_duplicates import near_duplicates as group
from riskloom.llm.site_lines import drop_boilerplate

SCHEMA = "doc_id long, text string"


def _groups(rows):
    """Connected documents by comparing all pairs of word-pair sets."""
    sets, label = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(words)
        label[i] = i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((i, len(sets[i]), label[i], label[i] == i) for i in sets)


def test_groups_equal_all_pairs(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:i] + ["new" + str(i)] + words[i + 1 :])) for i in range(60)]  # one word replaced
    rows += [(100 + i, " ".join(words[i : i + 40])) for i in range(15)]  # a chain: ends differ, neighbours don't
    rows += [(200, None), (201, ""), (202, " \n "), (203, "alone"), (204, "Alone "), (205, "a b"), (206, "A\tb")]
    rows += [(300 + i, " ".join(words)) for i in range(5)] + [(400, "long " * 5000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", kept string").repartition(4)
    assert sorted(tuple(r) for r in group(docs).collect()) == _groups(rows)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # now the large group takes several blocks
    assert sorted(tuple(r) for r in group(docs).collect()) == _groups(rows)
    assert group(docs.limit(0)).count() == 0


def test_full_sets_are_not_written_between_steps(spark, monkeypatch):
    written, write = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, job: written.append(df.columns) or write(df, job))
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "other words")], SCHEMA)
    assert {r.doc_id: r.component_id for r in group(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert written and not [columns for columns in written if "pairs" in columns]


def test_sets_alike_each_other_but_not_their_hubs_are_paired(spark):
    sets = [(1, [*range(1, 33)]), (2, [*range(1, 32), 33])]
    for hub, start in enumerate((1, 11, 21), 10):  # each shares a third of both, and much with forty others
        own = [*range(1000 * hub, 1000 * hub + 21)]
        sets += [(hub, [*range(start, start + 11), *own])] + [(100 * hub + i, own) for i in range(40)]
    found = near_duplicates.hub_pairs(spark.createDataFrame(sets, "doc_id long, sketch array<long>")).collect()
    assert {(r.hub, r.doc_id) for r in found} & {(1, 2), (2, 1)}


def test_boilerplate_is_a_share_of_a_sites_pages(spark):
    rows = [(i, "big", f"menu\nown {i}\n\n menu " if i < 10 else f"own {i}\nrare") for i in range(60)]
    rows += [(100 + i, None, f"menu\ntext {i}") for i in range(4)]  # too few pages to judge, and no site
    rows += [(200 + i, "copies", "first\nsecond") for i in range(30)] + [(300, "big", None), (301, "big", "")]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, source string, text string, lines int")
    got = {r.doc_id: r for r in drop_boilerplate(pages).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "own 3\n" and got[3].dropped_lines == 2
    assert got[40].text == "own 40"  # 50 of 62 pages carry "rare"
    assert got[101].text == "menu\ntext 1" and got[205].text == "first\nsecond"
    assert got[300].text is None and got[301].text == "" and got[7].lines == 5
    assert drop_boilerplate(pages.limit(0)).count() == 0


def test_fingerprints_of_edited_documents(spark, sf001):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = sorted(((r.doc_id, r.text or "") for r in rows), reverse=True)
    of_text = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert of_text.setdefault(text, got[i].fingerprint) == got[i].fingerprint
    nearer = sum(r.near_edited > r.near_next for r in got.values())
    assert nearer > 0.95 * len(got)


def test_fingerprints_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, ""), (3, None), (9000, "a b c"), (9001, "x " * 4000)], SCHEMA)
    lexicon = fingerprints.band_lexicon(docs)
    parts = {r.doc_id: r.p for r in docs.select("doc_id", fingerprints.signatures(F.col("text"), lexicon).alias("p")).collect()}
    assert parts[1] == parts[9000] != parts[9001] and parts[2] is None and parts[3] is None
    following = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert following == {9001: "a b c", 9000: None, 3: "", 2: "a b c", 1: "x " * 4000}
    assert fingerprints.band_lexicon(docs.limit(0)) == [0] * (fingerprints.TERMS // 32)


def test_licence_names_equal_a_direct_search(spark, sf001):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = []
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        words = word.findall((r.text or "").lower())
        at = [(i, label) for p, label in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        ends = (min(at)[0], max(at)[0]) if at else (None, None)
        want.append((r.doc_id, len(words), len(at), *ends, ",".join(sorted({label for _, label in at}))))
    got = document_licences(spark, sf001).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in got)


def test_notice_with_changed_words_is_found(spark):
    notice = (
        "Redistribution and use in source and also binary forms, with or without modification, are permitted"
        " provided that the following terms are met:"
    )
    docs = spark.createDataFrame([(1, "x y " + notice), (2, "use in source"), (3, None), (4, "MIT license MIT License")], SCHEMA)
    got = sorted((r.doc_id, r.label, r.first_word) for r in licence_spans(docs).collect())
    assert got == [(1, "bsd", 2), (4, "mit", 0), (4, "mit", 2)]


def test_short_notices_with_a_word_more_are_found(spark):
    texts = ["Licensed under the CC BY 4.0", "Licensed under the CC BY-SA 4.0", "licensed under the CC BY-NC 4.0."]
    texts += ["Licensed under CC BY-SA 4.0", "Licensed under CC BY-ND 4.0", "cc by 4.0 4.0 4.0 4.0", "under cc 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = sorted((r.doc_id, r.label) for r in licence_spans(docs).collect())
    assert got == [(0, "cc-by"), (1, "cc-by-sa"), (2, "cc-by-nc"), (3, "cc-by-sa")]
