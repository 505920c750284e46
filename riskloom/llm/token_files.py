"""Binary token files for training: one long id array per shard with random access.

A shard holds, in this order,

* the token ids of its documents, one after another, as little-endian unsigned integers
  of 16 bits where the vocabulary allows it and 32 bits otherwise;
* the documents' ids and their start positions (one more than there are documents), both
  Elias-Fano coded, so that any document is found without a table of 64-bit offsets;
* a trailer of four 64-bit integers: bytes per token id, number of token ids, length of
  the coded part, and a format mark.

Shards follow one another in ascending document id; the ``manifest`` table beside them
names each with the number of ids in all shards before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.chunk_encoding import byte_bpe_encoder, text_slices, tokenizer_path
from riskloom.llm.elias_fano import EliasFano
from riskloom.session import table_path, work_dir

FORMAT_MARK = 0x314E4B54  # "TKN1"
TRAILER_BYTES = 32
READ_IDS = 4 << 20  # token ids read at a time
MANIFEST = "path string, position int, documents long, tokens long"


def token_arrays(texts: pa.Array, tokenizer_file: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, all ids with ``end_id`` after each text, and
    the position where each text's ids end."""
    encoder = byte_bpe_encoder(tokenizer_file)
    for first, part in text_slices(texts):
        encoded = encoder.encode(part)
        ends = np.frombuffer(encoded.buffers()[1], np.int32)[1 : len(part) + 1] // 4
        ids = np.frombuffer(encoded.buffers()[2] or b"", "<u4", int(ends[-1]))
        yield first, np.insert(ids, ends, end_id), ends + np.arange(1, len(part) + 1)


class ShardReader:
    """Random access to one shard."""

    def __init__(self, path: str):
        files, inner = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        self.width, self.tokens, coded, mark = (
            int(x) for x in np.frombuffer(self.file.read_at(TRAILER_BYTES, size - TRAILER_BYTES), "<i8")
        )
        if mark != FORMAT_MARK:
            raise ValueError(f"{path} is not a token file")
        data = self.file.read_at(coded, size - TRAILER_BYTES - coded)
        self.doc_ids, used = EliasFano.from_bytes(data)
        self.starts, _ = EliasFano.from_bytes(data[used:])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from position ``start`` to ``stop``."""
        data = self.file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """Token ids of the shard's document number ``i``."""
        return self.ids(self.starts.select(i), self.starts.select(i + 1))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` into shards under ``folder``, in ascending ``id_column``; return
    the manifest.

    A null text is empty and yields its end id alone. Equal ids stay separate documents.
    Rows without an id can't be looked up and are left out. Other columns are ignored. An
    empty table gives an empty manifest. A task that runs again writes a file of a new
    name, and the manifest lists only files of tasks that ended.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else 4
        files, inner = pafs.FileSystem.from_uri(folder)
        position = TaskContext.get().partitionId()
        name = f"shard-{position:06d}-{uuid.uuid4().hex}.ids"
        doc_ids, starts, tokens, out = [], [np.zeros(1, np.int64)], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                files.create_dir(inner, recursive=True)
                out = files.open_output_stream(f"{inner}/{name}")
            doc_ids.append(batch.column(0).to_numpy())
            for _, ids, ends in token_arrays(batch.column(1), tokenizer_file, end_id):
                out.write(ids.astype(f"<u{width}").tobytes())
                starts.append(ends + tokens)
                tokens += len(ids)
        if out is None:
            return
        doc_ids = np.concatenate(doc_ids)
        coded = EliasFano.encode(doc_ids).to_bytes() + EliasFano.encode(np.concatenate(starts)).to_bytes()
        out.write(coded)
        out.write(np.array([width, tokens, len(coded), FORMAT_MARK], "<i8").tobytes())
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": f"{folder}/{name}", "position": position, "documents": len(doc_ids), "tokens": tokens}],
            pa.schema([("path", pa.string()), ("position", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .where("id is not null")
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    before, rows = 0, []
    for shard in sorted(ordered.mapInArrow(write, MANIFEST).collect(), key=lambda r: r.position):  # a row per file
        rows.append((shard.path, shard.position, shard.documents, shard.tokens, before))
        before += shard.tokens
    spark.createDataFrame(rows, f"{MANIFEST}, start long").coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of token files: ``doc_id``, ``start`` (ids in all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader = ShardReader(shard["path"])
                doc_ids, starts = reader.doc_ids.values(), reader.starts.values()
                i = 0
                while i < len(doc_ids):
                    j = max(i + 1, int(np.searchsorted(starts, starts[i] + READ_IDS, side="right")) - 1)
                    ids = reader.ids(int(starts[i]), int(starts[j]))
                    offsets = ((starts[i : j + 1] - starts[i]) * 4).astype(np.int32)
                    binary = pa.Array.from_buffers(
                        pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[i:j]),
                            pa.array(starts[i:j] + shard["start"]),
                            pa.array(np.diff(starts[i : j + 1])),
                            binary,
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    i = j

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the whole document table as token files and list the documents found in them,
    with a checksum of each document's ids, to prove the files complete."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    folder = f"{work_dir(spark, 'token_files')}/shards"
    write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
