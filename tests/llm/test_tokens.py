"""Token files, sentence pieces and packing against the tokenizer libraries themselves."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import chunk_encoding
from riskloom.llm.chunk_encoding import encode_joined, tokenizer_path
from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.packing import SEQUENCE_TOKENS, pack_documents
from riskloom.llm.sentence_pieces import encode_and_decode
from riskloom.llm.token_files import ShardReader, read_token_files, write_token_files

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made up for the test: odd white space, marks, several scripts, empty, null, repeated and long texts.
TEXTS = [
    (7, "one two  three "), (3, None), (4, ""), (1, " \n a\tb   c"), (9, "▁x ▁ y▁ z"), (2, "same words"),
    (5, "same words"), (6, "naïve 😀 Ελλάδα <|endoftext|>"), (8, "word " * 9000 + "end"), (10, "\x00 \x1c q"),
    (11, "a <|endoftext|> b<|endoftext|>c <|endoftext|>"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, start long, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in TEXTS}


def test_tokenizer_gets_few_texts_at_once(monkeypatch):
    sizes, real = [], Tokenizer.from_file(tokenizer_path(BPE))

    class Counting:
        get_vocab = staticmethod(real.get_vocab)
        from_file = staticmethod(lambda path: Counting())

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return real.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Counting)
    monkeypatch.setattr(chunk_encoding, "_ENCODERS", {})
    texts = [f" text {i}" for i in range(1200)]  # a space at the start: encoded whole
    coded = chunk_encoding.byte_bpe_encoder(tokenizer_path(BPE)).encode(pa.array(texts)).to_pylist()
    assert max(sizes) <= 500
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [real.encode(t).ids for t in texts]


def test_elias_fano_round_trip():
    draw = np.random.default_rng(1)
    for values in ([], [5], [0, 0, 0], [7, 7, 2**40], np.sort(draw.integers(-50, 10**6, 3000)), np.arange(1000)):
        coded, used = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
        assert coded.values().tolist() == list(values) and used == len(coded.to_bytes())
        assert [coded.select(i) for i in range(0, len(values), 97)] == list(values)[::97]


def test_token_files_hold_every_document_in_order(spark, docs, expected, tmp_path):
    folder = str(tmp_path / "tokens")
    manifest = write_token_files(docs, folder, tokenizer_path(BPE), end_id=0)
    before = 0
    for row in read_token_files(spark, folder).orderBy("doc_id").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert (row.start, row.n_tokens) == (before, len(expected[row.doc_id]))
        before += row.n_tokens
    assert before == sum(map(len, expected.values()))
    reader = ShardReader(manifest.orderBy("position").first().path)
    assert reader.document(0).tolist() == expected[reader.doc_ids.select(0)]
    empty = write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path(BPE), end_id=0)
    assert empty.count() == 0 and read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_sentence_pieces_equal_the_library(docs):
    model = SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(docs, tokenizer_path(PIECES)).collect()}
    for i, text in TEXTS:
        ids = model.encode(text or "", add_eos=True)
        assert got[i] == (ids, model.decode(ids))
    assert encode_and_decode(docs.limit(0), tokenizer_path(PIECES)).count() == 0


def test_packed_sequences_hold_each_id_once_with_little_padding(spark, sf001, docs, expected):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_path(BPE), end_id=0).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in pieces.items()} == expected
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE_TOKENS
    assert pack_documents(docs.limit(0), tokenizer_path(BPE), end_id=0).count() == 0
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    total = pack_documents(table, tokenizer_path(BPE), end_id=0).selectExpr(
        "sum(length) tokens", "count(distinct sequence_id) sequences"
    ).first()
    assert total.tokens > 0.99 * SEQUENCE_TOKENS * total.sequences


def test_chunks_are_encoded_many_at_a_time():
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE))
    vocabulary, texts_given = tokenizer.get_vocab(), []
    begins_chunk = np.zeros(max(vocabulary.values()) + 1, bool)
    begins_chunk[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(texts):
        texts_given.extend(texts)
        return [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    # Made up for the test: white space inside or at an end, marks, a special token and plain words.
    chunks = ["", "a\nb", "end\n\n", "́x", "Ġ", "<|endoftext|>", "x<|endoftext|>y", "\x00", "😀", "it's"]
    chunks += [f"w{i}" for i in range(500)]
    got = encode_joined(chunks, encode, begins_chunk)
    assert len(texts_given) < 40
    assert got == encode([" " + c for c in chunks])
    # Without a known start of chunks, each is encoded alone.
    assert encode_joined(chunks, encode, np.zeros_like(begins_chunk)) == got
