"""Token counts and piece ids against the tokenizers' own libraries."""

import os
import sys
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm.sentencepieces import MARK, MODEL, PieceCodec, encoded_documents
from tidewater.llm.token_counts import VOCABULARY, TokenCounter, document_token_counts, fits, prefix_token_counts

TEXTS = [None, "", " ", "a   b", "it's we'll 've 're x", "a <|endoftext|> b  <|endoftext|>", "\x1c a\x85b c　 d", "日本語 😀😀 é ½", "a" * 3000,
         " " * 500, "\t\t\tx\r\n\n y", "à ́b ﬁ", "▁▁ x ▁", "<s> <unk> <0x41>", "The same line.", "The same line.", *(" " * n + "🙂." for n in range(20))]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(TEXTS)], "doc_id long, text string, size string, piece_ids int")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(documents, folder):
    library = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    got = {r.doc_id: r for r in document_token_counts(documents, limit=10).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 10)
        assert len(library.encode((text or "")[: got[i].fitting_chars], add_special_tokens=False)) <= 10


def test_every_prefix_equals_the_library(folder):
    library, counter = Tokenizer.from_file(os.path.join(folder, VOCABULARY)), TokenCounter(os.path.join(folder, VOCABULARY))
    for text in filter(None, TEXTS):
        text = text[:80]
        assert counter.prefixes(text) == [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]


def test_stored_prefixes_answer_budgets(documents):
    rows = documents.filter("length(text) < 100").select("text", prefix_token_counts(F.col("text")).alias("n"))
    assert all(r.n[r.k] <= 3 and all(n > 3 for n in r.n[r.k + 1 :]) for r in rows.select("n", fits(F.col("n"), 3).alias("k")).collect())


def test_pieces_equal_the_library_and_decode(documents, folder):
    library = SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
    for row in encoded_documents(documents).collect():
        assert row.piece_ids == library.encode(TEXTS[row.doc_id] or "")
        assert row.restored or MARK in TEXTS[row.doc_id]  # the mark itself comes back as a space


def test_decoding_follows_the_library(folder):
    codec = PieceCodec(os.path.join(folder, MODEL))
    for ids in ([], [1, 15043, 2], [0xC3 + 3, 5], [259, 259]):
        assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[0].strip() == codec.model.decode(ids).strip()


@pytest.fixture(scope="module")
def new_words():
    """Two texts of 50,625 words made up for the test, which share no word."""
    ends = ["the", "ing", "ou", "er", "ist", "ana", "que", "ly", "re", "con", "um", "ble", "sh", "or", "ti"]
    words = ["".join(parts) for parts in product(ends, repeat=4)]
    return " ".join(word + "a" for word in words), " ".join(word + "e" for word in words)


def test_new_words_are_encoded_together(folder, new_words):
    codec, calls = PieceCodec(os.path.join(folder, MODEL)), 0

    def count(*_):
        nonlocal calls
        calls += 1

    codec.encode([new_words[0]])
    sys.setprofile(count)
    try:
        codec.encode([new_words[1]])
    finally:
        sys.setprofile(None)
    assert calls < 50_625


def test_encoded_words_do_not_stay_in_memory(folder, new_words):
    codec = PieceCodec(os.path.join(folder, MODEL))
    tracemalloc.start()
    try:
        for text in new_words:
            codec.encode([text])
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 3_000_000


def test_empty_table(documents):
    assert document_token_counts(documents.limit(0)).count() == encoded_documents(documents.limit(0)).count() == 0
