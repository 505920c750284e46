"""SentencePiece encoding and decoding of whole documents.

Words recur far more often than new ones appear, so each distinct word is segmented once
per worker and the ids are joined back by position (see ``chunk_encoding``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import piece_encoder, text_slices, tokenizer_path
from riskloom.session import table_path


def encode_and_decode(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` (the model's ids of the whole text and its
    end id) and ``decoded`` (the text that those ids give back).

    A null text is empty and has the end id alone. Repeated rows and null ids stay as they
    are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, model = piece_encoder(model_file)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                encoded = encoder.encode(texts)
                ends = np.frombuffer(encoded.buffers()[1], np.int32)[1 : len(texts) + 1] // 4
                ids = np.frombuffer(encoded.buffers()[2] or b"", "<u4", int(ends[-1])).astype(np.int32)
                ids = np.insert(ids, ends, model.eos_id())
                offsets = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)]).astype(np.int32)
                decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def sentence_piece_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encode and decode the whole document table; digests of ids and text show whether
    another tokeniser run gives the same."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    coded = encode_and_decode(docs, tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
