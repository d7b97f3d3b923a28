"""Sequences hold every token of every document once, in powers of two."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import VOCABULARY, WordEncoder, packed_sequences, piece_lengths, sequence_layout, token_ids

# made-up texts for the tests
TEXTS = ["The  quick\tfox's den\n", "", None, " ", "ΟΔΟΣ İstanbul ＡＢＣ éte", "a<|endoftext|>b <|startoftext|>", "Größe² ½ don't WE'LL x\x1cy\x85z",
         "naïve œuvre “quoted” 😀 12,345.67", "word " * 3000, "The  quick\tfox's den\n", "__a_b__ $$$ ...", "́ alone"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_lengths_are_the_binary_digits():
    for n in (1, 2, 3, 2047, 2048, 2049, 10_000):
        found = piece_lengths(n)
        assert sum(found) == n and found == sorted(found, reverse=True) and len({x for x in found if x < 2048}) == sum(x < 2048 for x in found)
    assert piece_lengths(13, 4) == [4, 4, 4, 1]


def test_sequences_give_every_document_back(spark, library):
    rows = [(i if i != 3 else None, text, "x", 7) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").coalesce(2)
    packed = packed_sequences(documents, longest=1024)
    found = {}
    for r in packed.collect():
        assert len(r.ids) == r.length and r.length & (r.length - 1) == 0 and r.length <= 1024
        found.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
    twice = sorted(found.pop(0))
    assert twice[::2] == twice[1::2] and [token for _, ids, _ in twice[::2] for token in ids] == expected(library, TEXTS[0]) + [1]
    for key, text in ((i if i != 3 else None, text) for i, text in enumerate(TEXTS) if i):
        whole = [token for _, ids, _ in sorted(found[key]) for token in ids]
        assert whole == expected(library, text) + [1] and {total for *_, total in found[key]} == {len(whole)}
    assert packed.select("sequence_id").distinct().count() == packed.count()


def test_layout_has_the_checksum_of_the_ids(spark, library):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for r in sequence_layout(packed_sequences(documents)).collect():
        own = (expected(library, TEXTS[r.doc_id]) + [1])[r.start : r.start + r.length]
        assert (r.ids_crc32, r.offset) == (zlib.crc32(np.array(own, "<u4").tobytes()), 0)
    assert sequence_layout(packed_sequences(documents.limit(0))).count() == 0


def test_long_texts_are_encoded_in_parts(library):
    text = "Some words, " * 100_000
    ids = next(token_ids(pa.array([text, None]), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    assert np.frombuffer(ids, np.int32).tolist() == 100_000 * expected(library, "some words,")


def test_new_words_go_through_the_library_many_at_a_time():
    use = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    library, sent = use.library, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    use.library = Watched()
    letters = random.Random(7)
    text = " ".join("".join(letters.choices("aeinorstßé", k=9)) for _ in range(5000))  # made-up words
    for _ in range(2):
        assert np.frombuffer(use.encode([text])[0], np.int32).tolist() == expected(library, text)
    assert len(sent) <= 10


def test_any_mix_of_characters_is_encoded_as_by_the_library(library):
    pieces = [*"'''stmdSa12½²éÉßµ×÷.$ª\xad\x85\xa0\x1c\x00 \n", "re", "VE", "ll", "<|", "|>"]
    choose = random.Random(3)
    for some in (pieces, [*pieces, "<|endoftext|>", "Σ", "İ", "\u0301", "“", "😀"]):
        texts = ["".join(choose.choices(some, k=choose.randint(0, 14))) for _ in range(5000)]  # made-up texts
        found = token_ids(pa.array(texts), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [expected(library, text) for text in texts]


def test_lengths_beyond_powers_of_two_are_refused(spark):
    with pytest.raises(ValueError):
        packed_sequences(spark.createDataFrame([(1, "a")], "doc_id long, text string"), longest=1000)
