"""Find secrets in texts: passwords and keys of known form, and strings too random to be words.

A window slides over every long string of hex digits or of base64 characters. Where the Shannon
entropy of the window's characters is high enough, the string counts as random, unless the
allow-list knows it as harmless. The window's counts change by one character entering and one
leaving, so the work grows with the text and not with the window.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import table_path

# Known forms: kind, pattern, its group that holds the secret, and that group's least length.
FORMS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

WINDOW = 20  # characters
# Character classes: kind, characters, and the least entropy of a window in bits a character.
# Words written together reach about 3.5 bits, random base64 text about 4.
CLASSES = [("random_hex", "0-9A-Fa-f", 3.0), ("random_text", "A-Za-z0-9+/_=-", 3.8)]

# Random-looking strings that are no secrets.
ALLOWED = [
    r"[A-Za-z]*(?:[+/_=-]+[A-Za-z]*)*",  # words, joined words, paths and rules: no digit
    r"[0-9]*(?:[+/_=-]+[0-9]*)*",  # numbers, dates and times
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # record identifiers
    r"(?i).*(?:example|0123456789|abcdefghij).*",  # placeholders and alphabets
]

SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int, entropy: double>>"
_SCALE = 1 << 20
_WEIGHTS = [round(_SCALE * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)]  # whole, so that sums stay exact

# What every text with a span holds; most texts are settled by this one quick search.
_HINT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|[A-Za-z0-9+/_=-]{20}"""


def window_entropies(string: str) -> Iterator[float]:
    """Entropy in bits a character of each window of ``string``; of all of it, if it is shorter."""
    size = min(WINDOW, len(string))
    counts, total = dict.fromkeys(string, 0), 0
    for i, entering in enumerate(string):
        n = counts[entering] = counts[entering] + 1
        total += _WEIGHTS[n] - _WEIGHTS[n - 1]
        if i + 1 >= size:
            yield math.log2(size) - total / _SCALE / size
            leaving = string[i + 1 - size]
            n = counts[leaving] = counts[leaving] - 1
            total += _WEIGHTS[n] - _WEIGHTS[n + 1]


def random_parts(string: str, least: float) -> list[tuple[int, int, float]]:
    """Start, end and highest entropy of each part of ``string`` whose windows reach ``least``."""
    parts: list[tuple[int, int, float]] = []
    for start, entropy in enumerate(window_entropies(string)):
        if entropy >= least:
            if parts and start <= parts[-1][1]:
                first, _, highest = parts.pop()
                parts.append((first, start + WINDOW, max(highest, entropy)))
            else:
                parts.append((start, start + WINDOW, entropy))
    return parts


class SecretScanner:
    """Compiled forms, classes and allow-list; ``spans`` finds the secrets of one text."""

    def __init__(self, forms: list, classes: list, allowed: list[str]):
        self.forms = [(kind, re.compile(form), group, least) for kind, form, group, least in forms]
        self.classes = [(kind, re.compile(f"[{characters}]{{{WINDOW},}}"), least) for kind, characters, least in classes]
        self.allowed = [re.compile(form) for form in allowed]
        self.order = {kind: i for i, (kind, *_) in enumerate([*forms, *classes])}

    def spans(self, text: str) -> list[dict]:
        found = []
        for kind, form, group, least in self.forms:
            for match in form.finditer(text):
                if len(match[group]) >= least:
                    found.append((match.start(), match.end(), kind, max(window_entropies(match[group]))))
        for kind, form, least in self.classes:
            found.sort()
            starts, reach = [span[0] for span in found], list(accumulate((span[1] for span in found), max))
            for match in form.finditer(text):
                if any(allowed.fullmatch(match[0]) for allowed in self.allowed):
                    continue
                for start, end, entropy in random_parts(match[0], least):
                    start, end = match.start() + start, match.start() + end
                    before = bisect_right(starts, start)
                    if not before or reach[before - 1] < end:  # no span holds it already
                        found.append((start, end, kind, entropy))
        found.sort(key=lambda span: (span[0], self.order[span[2]]))
        return [{"kind": kind, "start": start, "end": end, "entropy": entropy} for start, end, kind, entropy in found]


def secret_spans(
    docs: DataFrame, forms: list = FORMS, classes: list = CLASSES, allowed: list[str] = ALLOWED
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id`` and ``spans``, the secrets in order.

    A span has its ``kind``, ``start`` and ``end`` in code points, and the highest entropy of a
    window in it. Strings of known form always count; random ones only where no span holds them
    already and no pattern of ``allowed`` matches the whole string. Null and empty texts have no
    spans, repeated rows and null ids stay as they are, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(forms, classes, allowed)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("entropy", pa.float64())]))
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                texts = pc.fill_null(texts.cast(pa.string()), "")
                likely = pc.match_substring_regex(texts, _HINT) if forms is FORMS else pa.array([True] * len(texts))
                found = [scanner.spans(text.as_py()) if hint.as_py() else [] for text, hint in zip(texts, likely, strict=True)]
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPANS)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in each document of the whole table: how many of each known form, a digest of
    their places to compare runs by, and the places of all spans as ``kind:start:end``."""
    found = secret_spans(spark.read.parquet(table_path(table_dir, "documents")))
    forms = [kind for kind, *_ in FORMS]
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in forms],
        F.sha2(_places(_of_kinds(*forms)), 256).alias("base_sha256"),
        _places(F.col("spans")).alias("spans"),
    )
