"""Personal data and text quality."""

import hashlib
import os
import re

import numpy as np

from tidewater.llm.pii import masked, personal_data
from tidewater.llm.quality import index_vectors, scored_documents, terms, train

# made-up addresses and numbers for the tests
TEXTS = ["a@b.c_d@e.f x@y a@b..c a.b@c.d.e.@z.q", "1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.4", "4111 1111 1111 1111 4111-1111-1111-1111 4111  1111 12",
         "+1 (788) 555-2942 +49 30 1234567. +1", None, "", "1 " * 20000, "a.b" * 9000 + "@c" + ".d" * 9000, "\x01 a\x01b@c.d é😀 x@y.zz", "5" * 20000,
         "4111\x011111 1111 1111", "a@b.c" * 300]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_checked_spans_equal_plain_patterns(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1)]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string, text_id int")).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, TEXTS[row.doc_id] or "") if valid(kind, m[0]))
        assert row.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
        assert {s[2] for s in spans} <= set(row.spans.split(","))
        assert row.n_email == sum(s[1] == 0 for s in spans)


def test_masking_keeps_everything_else(spark):
    rows = [(1, "é write to jo@x.org or +1 (788) 555-2942, now", "s"), (2, None, "s"), (3, "nothing here", None)]
    got = masked(spark.createDataFrame(rows, "doc_id long, text string, spans string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "é write to [EMAIL] or [PHONE], now", "s"), *rows[1:]]


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    scored = scored_documents(documents, labels)
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_texts_without_words_or_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in scored_documents(documents, labels).collect()] == [0.5] * 4
    assert scored_documents(documents.limit(0), labels).count() == personal_data(documents.limit(0)).count() == 0


def test_word_vectors_come_from_all_documents(spark):
    texts = ["one two three four two", "words that no label covers", "", "alone", "far " * 40000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got, _ = train(documents, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    index = index_vectors()
    want = index * 0.5
    for rows, _ in terms([text.encode() for text in texts]):
        mixed = np.pad(index[rows].sum(axis=0), ((2, 2), (0, 0)))
        near = mixed[:-4] + mixed[1:-3] + mixed[3:-1] + mixed[4:]
        for row in rows:
            np.add.at(want, row, near)
    assert np.allclose(got, want / np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-6), atol=1e-5)
