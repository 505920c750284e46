"""Text quality by a vote of labelled documents that are written alike.

Each document becomes a vector of how its words look: which kinds of characters they are
made of, and whether they repeat the word before. The singular vectors of a labelled
sample (latent semantic analysis) reduce it to a few dimensions. A document's score is the
mean label of its nearest labelled neighbours by cosine, weighted by similarity. Words
themselves don't count, so all languages and subjects are judged alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import text_slices
from riskloom.session import table_path

SAMPLE_ROWS = 4000  # labelled documents that the model keeps, at most
TERMS = 1024  # word looks are hashed to so many terms
DIMENSIONS = 48
NEIGHBOURS = 25
ACCEPT = 0.3  # least score of an accepted document
BLOCK = 1024  # documents made into vectors at a time
COMPARED = 128  # documents compared with the whole sample at a time

_LOOKS = [
    (re.compile(r"[^\W\d_A-Z]+"), "a"),
    (re.compile(r"[A-Z]{2,}"), "^"),
    (re.compile(r"[A-Z]"), "A"),
    (re.compile(r"\d+"), "0"),
]


def look_of(word: str) -> int:
    """Term of a word's look: runs of letters and digits shortened to one sign each."""
    for pattern, sign in _LOOKS:
        word = pattern.sub(sign, word)
    return zlib.crc32(word.encode()) % (TERMS // 2)


def look_vectors(texts: pa.Array) -> np.ndarray:
    """Unit vectors (square roots of term shares) of a slice of texts. The upper half of the
    terms counts words equal to the one before. Texts without words get zeros."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    looks = np.array([look_of(w) if w else -1 for w in coded.dictionary.to_pylist()], np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    term = looks[codes] if len(codes) else codes
    used = term >= 0
    cell = row[used] * TERMS + term[used] + again[used] * (TERMS // 2)
    counts = np.bincount(cell, minlength=len(texts) * TERMS).reshape(len(texts), TERMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class QualityModel:
    """A bounded sample of labelled documents as latent vectors."""

    weights: np.ndarray  # of the terms
    axes: np.ndarray  # terms x dimensions
    sample: np.ndarray  # rows x dimensions, of unit length
    labels: np.ndarray

    @staticmethod
    def fit(looks: np.ndarray, labels: np.ndarray) -> QualityModel:
        if not len(labels):
            return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
        weights = np.log((1 + len(looks)) / (1 + (looks > 0).sum(axis=0))) + 0.1
        weighted = looks * weights
        _, vectors = np.linalg.eigh(weighted.T @ weighted)  # right singular vectors, ascending
        model = QualityModel(weights, vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32), None, labels.astype(np.float32))
        model.sample = model.latent(looks)
        return model

    def latent(self, looks: np.ndarray) -> np.ndarray:
        vectors = (looks * self.weights).astype(np.float32) @ self.axes.astype(np.float32)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, looks: np.ndarray) -> np.ndarray:
        """Weighted vote of the nearest neighbours; without any likeness, the mean label."""
        if not len(self.labels):
            return np.ones(len(looks))
        return np.concatenate([self._votes(looks[i : i + COMPARED]) for i in range(0, max(len(looks), 1), COMPARED)])

    def _votes(self, looks: np.ndarray) -> np.ndarray:
        likeness = self.latent(looks) @ self.sample.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 0).astype(float) ** 8
        total = votes.sum(axis=1)
        score = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
        return np.clip(np.where(total > 0, score, self.labels.mean()), 0, 1)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of at most BLOCK texts with the index of their first row, so that the vectors made
    of them take little of a worker's memory."""
    for first, part in text_slices(texts):
        for at in range(0, len(part), BLOCK):
            yield first + at, part.slice(at, BLOCK)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``sample_rows`` documents that ``labels`` (doc_id, quality) covers,
    drawn by a hash of their id. Rows with a null label or text, and repeats of a text, are
    left out."""
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = (
        docs.select("doc_id")
        .join(marked, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                looks = [row.tobytes() for row in look_vectors(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(looks, pa.binary())], ["quality", "looks"]
                )

    texts = docs.where("text is not null").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(vectors, "quality int, looks binary").distinct().collect()  # the bounded sample
    rows = sorted((r["looks"], r["quality"]) for r in rows)
    looks = np.array([np.frombuffer(x, np.float32) for x, _ in rows]).reshape(len(rows), TERMS)
    return QualityModel.fit(looks, np.array([q for _, q in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document. A text that is
    null or has no words gets the sample's mean label; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SAMPLE_ROWS x DIMENSIONS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                scores = shared.value.scores(look_vectors(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(scores)], ["doc_id", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the whole document table. A fifth of the labels, by a checksum of the document
    id, is held out, so that the scores can be judged on documents the model never saw."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
