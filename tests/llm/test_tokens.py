"""Tokenising operators against the tokenizer libraries on whole texts, and round trips."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ridewright.llm import byte_bpe, huffman, token_counts, token_files

sentencepiece = pytest.importorskip("sentencepiece")
# Made up for the test.
TEXTS = [
    (4, None), (2, ""), (3, "It's 42  degrees,\n\n isn't it?  "), (1, "<|endoftext|> <s> déjà vu   日本語 🙂 "), (5, " a"), (5, " a"),
    (7, "  ".join(random.Random(3).choices(["we're", "ok", "3.14", "naïve", "...", "\n\n", "x" * 50], k=4000))), (8, " " * 3000), (None, "no id"),
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_matches_the_library_and_decodes(documents, folder):
    file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.encoding(open(file, "rb").read())
    tokens = byte_bpe.decode(byte_bpe.encode(documents(TEXTS), file, chunk=1000, overlap=100), file).collect()
    found = sorted((str(r.doc_id), np.frombuffer(r.ids, np.uint32).tolist(), r.content.decode()) for r in tokens)
    assert found == sorted((str(i), encoder.encode_ordinary(text or ""), text or "") for i, text in TEXTS)


def test_huge_texts_are_not_cut_after_blank_lines(documents, scratch_dir):
    tokens = [*(bytes([i]) for i in range(256)), b"\n\n"]
    ranks = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens))
    file = os.path.join(scratch_dir, "blank_lines.tiktoken")
    with open(file, "wb") as out:
        out.write(ranks)
    text = "x" * 998 + "\n\n" + "word " * 300  # the second chunk starts at the first "word"
    row = byte_bpe.encode(documents([(1, text)]), file, chunk=1000, overlap=100).first()
    assert np.frombuffer(row.ids, np.uint32).tolist() == byte_bpe.encoding(ranks).encode_ordinary(text)


def test_few_texts_are_encoded_at_a_time(folder):
    ranks = open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb").read()
    texts = pa.record_batch([pa.array(range(1000)), pa.array([f"text {i}" for i in range(1000)])], ["doc_id", "text"])
    found = list(byte_bpe._encode(iter([texts]), ranks, ["doc_id"]))
    assert max(map(len, found)) <= byte_bpe.ENCODED_ROWS
    assert pa.Table.from_batches(found)["doc_id"].to_pylist() == list(range(1000))


def test_counts_match_the_library(documents, folder):
    file = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = token_counts.count_tokens(documents(TEXTS), file, limit=100, chunk=1000, overlap=100).collect()
    counts = [(i, len((text or "").encode()), len(model.encode(text or ""))) for i, text in TEXTS]
    assert sorted(map(tuple, found), key=str) == sorted(((*c, c[2] > 100) for c in counts), key=str)


def test_token_files_read_back(spark, documents, folder, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    token_files.write_ids(documents(TEXTS), file, f"{scratch_dir}/ids")
    found = token_files.read_ids(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 5, 7, 8]
    tokenizer, texts, start = Tokenizer.from_file(file), dict(TEXTS), 0
    for row in found:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, np.uint32).tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_few_texts_are_split_into_words_at_a_time(folder):
    definition = open(os.path.join(folder, "word_bpe_49k.json"), "rb").read()
    texts = pa.record_batch([pa.array(range(1000)), pa.array([f"text {i}" for i in range(1000)])], ["doc_id", "text"])
    found = list(token_files._encode(iter([texts]), definition, b""))
    assert max(map(len, found)) <= token_files.ENCODED_ROWS
    assert pa.Table.from_batches(found)["doc_id"].to_pylist() == list(range(1000))


def test_words_by_pieces_match_the_library(folder):
    from tokenizers import Tokenizer

    file, rng = os.path.join(folder, "word_bpe_49k.json"), random.Random(5)
    # Made up for the test: pieces that meet in new ways, with letters whose lower or composed form is special.
    parts = ["we", "'re", "'S", "'", "!!", "42", "İ", "ß", "É", "e\u0301", "ǅ", "Σ", "日本", "ª", "\u00ad", "\x1c", "\t", "\u00a0", "<|endoftext|>", "</w>", "LL"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(40)) for _ in range(300)]
    tokenizer, encoder = Tokenizer.from_file(file), token_files.WordEncoder(open(file, "rb").read())
    found = [np.frombuffer(ids, np.uint16).tolist() for ids in encoder.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_new_words_of_known_pieces_need_no_encoding(folder):
    encoder = token_files.WordEncoder(open(os.path.join(folder, "word_bpe_49k.json"), "rb").read())
    encoder.encode(["left-right (up)"])
    encoder.tokenizer = encoder.piece_tokenizer = None
    encoder._ids = lambda texts: [b""] * len(texts) if not texts else pytest.fail(f"encoded again: {texts}")
    assert len(encoder.encode(["Up-left right)"])[0]) == 2 * 5


def test_a_full_memory_keeps_what_came_first(folder, monkeypatch):
    encoder = token_files.WordEncoder(open(os.path.join(folder, "word_bpe_49k.json"), "rb").read())
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 10)
    texts = [f"often w{i} x{chr(97 + i)}y" for i in range(26)]
    found = [encoder.encode([text])[0] for text in texts]
    assert found == [b"".join(encoder._ids(text.split())) for text in texts]
    assert "often" in encoder.known and max(len(encoder.known), len(encoder.pieces)) < 20


def test_checksums_are_those_of_the_ids(spark, documents, folder, scratch_dir):
    token_files.write_ids(documents(TEXTS), os.path.join(folder, "word_bpe_49k.json"), f"{scratch_dir}/sums")
    tokens = token_files.read_ids(spark, f"{scratch_dir}/sums")
    ids = sorted((r.start, r.n_tokens, zlib.crc32(r.ids)) for r in tokens.collect())
    summed = token_files.checksums(tokens)
    assert sorted((r.start, r.n_tokens, r.ids_crc32) for r in summed.collect()) == ids
    # Ids go through one Python process per task, not from one into another.
    assert summed._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_no_documents_give_no_tokens(spark, documents, folder, scratch_dir):
    token_files.write_ids(documents([]), os.path.join(folder, "word_bpe_49k.json"), f"{scratch_dir}/none")
    assert token_files.read_ids(spark, f"{scratch_dir}/none").count() == 0
    assert byte_bpe.encode(documents([]), os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1, 1, 1], [2**i for i in range(30)], list(range(1000))])
def test_huffman_codes_are_short_enough_and_decode(counts):
    lengths = huffman.code_lengths(np.array(counts), 12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    code = huffman.Code(lengths, 12)
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3000)
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()
