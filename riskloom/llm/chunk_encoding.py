"""Tokenise texts by segmenting each distinct space-delimited chunk only once.

Neither tokenizer family used here builds a token that runs over a single space into
the next chunk, so a text's ids are the ids of its chunks, joined by position. A text
where this does not hold (white space beside a space, or at an end) is given to the
tokenizer whole. Results equal the tokenizer's own on every text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20  # texts encoded at a time, so that a worker's memory stays small
CACHED_CHUNKS = 400_000  # chunks whose ids a worker keeps between slices
ENCODED_TEXTS = 500  # texts a tokenizer gets at once: its results take far more memory than the ids
JOINED_CHUNKS = 20  # chunks that a byte-level tokenizer gets as one text

# A space next to other white space, or at the start or end of the text. The class also
# holds separators that only some libraries count as white space, and the mark that
# sentencepiece writes for a space.
IRREGULAR_SPACES = r"^ |[\s\x0b\x1c-\x1f\x85\p{Z}▁] | [\s\x0b\x1c-\x1f\x85\p{Z}▁]| $"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about SLICE_BYTES each, with the index of their first row. After
    the last, memory that Arrow no longer uses goes back to the system, as workers live on."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


class ChunkEncoder:
    """Encodes texts with a table of already segmented chunks.

    ``encode_texts`` turns whole texts into one bytes value each and ``encode_chunks``
    does the same for chunks that follow a space. The bytes of a text are the joined
    bytes of its parts.
    """

    def __init__(
        self,
        encode_texts: Callable[[list[str]], list[bytes]],
        encode_chunks: Callable[[list[str]], list[bytes]],
    ):
        self.encode_texts = encode_texts
        self.encode_chunks = encode_chunks
        self.table: dict[str, bytes] = {}

    def _chunk_bytes(self, chunks: list[str]) -> list[bytes]:
        table = self.table
        new = [c for c in chunks if c not in table]
        if len(table) + len(new) > CACHED_CHUNKS:
            kept = {c: table[c] for c in chunks if c in table}
            table.clear()
            table.update(kept)
        table.update(zip(new, self.encode_chunks(new), strict=True))
        return [table[c] for c in chunks]

    def encode(self, texts: pa.Array) -> pa.Array:
        """One binary value per text of a slice; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = pc.match_substring_regex(texts, IRREGULAR_SPACES)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = parts.offsets.to_numpy()
        words = parts.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int32)
        first = starts[:-1] - starts[0]
        heads = pc.if_else(whole, texts, pc.list_element(parts, 0)).to_pylist()
        known = self._chunk_bytes(words.dictionary.to_numpy(zero_copy_only=False).tolist())  # faster than to_pylist
        codes[first] = len(known) + np.arange(len(heads), dtype=np.int32)
        joined = pa.array(known + self.encode_texts(heads), pa.binary()).take(pa.array(codes))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1]
        offsets = np.ascontiguousarray(ends[starts - starts[0]])
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), joined.buffers()[2]])


def encode_joined(
    chunks: list[str], encode: Callable[[list[str]], list[bytes]], begins_chunk: np.ndarray
) -> list[bytes]:
    """Ids of distinct chunks that follow a space, several chunks encoded as one text.

    ``begins_chunk`` tells for each id whether its token begins with a space, which is where
    the text's ids are cut. Chunks with white space, and those of a text whose cuts are not
    as many as its chunks, are encoded alone."""
    plain = [c for c in chunks if c.split() == [c]]
    groups = [plain[i : i + JOINED_CHUNKS] for i in range(0, len(plain), JOINED_CHUNKS)]
    found: dict[str, bytes] = {}
    for group, ids in zip(groups, encode([" " + " ".join(g) for g in groups]), strict=True):
        cuts = (np.flatnonzero(begins_chunk[np.frombuffer(ids, "<u4")]) * 4).tolist()
        if len(cuts) == len(group):
            found.update(zip(group, [ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)])]))
    alone = [c for c in chunks if c not in found]
    found.update(zip(alone, encode([" " + c for c in alone]), strict=True))
    return [found[c] for c in chunks]


_ENCODERS: dict = {}  # by tokenizer file, in each worker process


def byte_bpe_encoder(path: str) -> ChunkEncoder:
    """Encoder for a byte-level BPE file of the ``tokenizers`` library; a text's bytes are
    its ids as little-endian unsigned 32-bit integers. The text of a special token has its id."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(texts: list[str]) -> list[bytes]:
            out = []
            for i in range(0, len(texts), ENCODED_TEXTS):
                for e in tokenizer.encode_batch_fast(texts[i : i + ENCODED_TEXTS], add_special_tokens=False):
                    out.append(np.array(e.ids, "<u4").tobytes())
            return out

        vocabulary = tokenizer.get_vocab()
        begins_chunk = np.zeros(max(vocabulary.values()) + 1, bool)
        begins_chunk[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ: a space
        _ENCODERS[path] = ChunkEncoder(encode, lambda chunks: encode_joined(chunks, encode, begins_chunk))
    return _ENCODERS[path]


def piece_encoder(path: str) -> tuple[ChunkEncoder, object]:
    """Encoder for a sentencepiece model whose pieces never cross a space, and the model.
    A text's bytes are its ids as little-endian unsigned 32-bit integers."""
    if path not in _ENCODERS:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
        if any("▁" in piece for piece in pieces):
            raise ValueError(f"pieces of {path} run over spaces; its texts can't be encoded in chunks")

        def encode(texts: list[str]) -> list[bytes]:
            return [np.array(ids, "<u4").tobytes() for ids in model.encode(texts, num_threads=1)]

        _ENCODERS[path] = (ChunkEncoder(encode, encode), model)
    return _ENCODERS[path]
