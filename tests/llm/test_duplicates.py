"""Near duplicates, repeats and benchmark passages against brute force."""

import hashlib
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tidewater.llm import jaccard, repeats
from tidewater.llm.contamination import contaminated
from tidewater.llm.jaccard import full_sets, group_counts, near_duplicates, probably_in, search_tree, sketch, undecided
from tidewater.llm.repeats import WINDOW, open_windows, repeats_removed, telling
from tidewater.llm.words import hashed_words

SCHEMA = "doc_id long, text string, first string, component long, names int"


def corpus(seed):
    """Made-up texts: families of near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefgh") + draw.choice("aeiou") * draw.randint(1, 3) + draw.choice("klmnprst")
    passage = [word() for _ in range(70)]
    texts = [None, "", " \n\t", "one two", "ONE two", "one two three", "x " * 130, "x " * 90, "de la " * 60, "de la " * 80]
    for size in (12, 60, 200, 900):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, 4, 7, 12):
            copy = list(base)
            for _ in range(edits * size // 100 + (edits > 0)):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(size)] + passage + [word() for _ in range(9)]))
    draw.shuffle(texts)
    return [(i * 3 + 1, text, "x", i, 0) for i, text in enumerate(texts)], " ".join(passage[5:50])


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rows, _ = corpus(seed)
    sets = {row[0]: shingles(row[1]) for row in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root(i)) for i, s in sets.items()}


def test_members_below_the_threshold_yield_only_joining_links():
    """Pages of one made-up template, most of them just too different to be linked."""
    draw = np.random.default_rng(9)
    common = draw.integers(0, 2**63, 170, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(0, 2**63, 30, dtype=np.uint64)])) for _ in range(300)]
    sets += [np.unique(np.append(own[:-3], draw.integers(0, 2**63, 3, dtype=np.uint64))) for own in sets[:40]]
    members = pd.DataFrame({
        "id": np.arange(len(sets)), "component": np.arange(len(sets)), "n_shingles": [len(own) for own in sets], "side": 2,
        "point": [group_counts(own).tobytes() for own in sets], "shingles": [own.tobytes() for own in sets]})
    found = search_tree(members)
    assert sorted(zip(found.min(axis=1), found.max(axis=1), strict=True)) == [(i, 300 + i) for i in range(40)]


def test_only_members_that_may_link_need_their_shingles():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 2**63, 200, dtype=np.uint64)) for _ in range(100)]
    sets += [np.append(own[:-3], own[-3:] + np.uint64(1)) for own in sets[:7]]
    members = pd.DataFrame({
        "first": 0, "id": np.arange(len(sets)), "component": np.arange(len(sets)), "n_shingles": [len(own) for own in sets], "side": 2,
        "point": [group_counts(own).tobytes() for own in sets]})
    assert sorted(undecided(members)["id"]) == [*range(7), *range(100, 107)]
    assert undecided(members.assign(component=1)).empty


def test_texts_stay_where_they_are_read(spark, monkeypatch):
    """Only ids are shuffled to find the texts whose shingles are compared."""
    plans, write = [], jaccard.stored

    def stored(frame, name):
        if name == "sets":
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, name)

    monkeypatch.setattr(jaccard, "stored", stored)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates(spark.createDataFrame(corpus(7)[0], SCHEMA)).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans and not [plan for plan in plans if "SortMergeJoin" in plan or "ShuffledHashJoin" in plan]


def test_rows_are_found_by_marked_ids(spark):
    rows = spark.range(-3000, 3000).selectExpr("if(id = 5, null, id) as doc_id")
    wanted = [-3000, -1, 0, 7, 2999]
    got = {r.doc_id for r in probably_in(rows, "doc_id", spark.createDataFrame([(i,) for i in wanted], "id long")).collect()}
    assert got >= set(wanted) and len(got) < 20
    assert probably_in(rows, "doc_id", spark.createDataFrame([], "id long")).isEmpty()


@pytest.mark.parametrize("step", [sketch, full_sets])
def test_long_texts_leave_a_task_in_small_batches(step):
    texts = [f"{i} " * 300_000 for i in range(6)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    parts = list(step(iter([batch])))
    assert [part.column(0).to_pylist() for part in parts] == [[0, 1], [2, 3], [4, 5]]


@pytest.mark.parametrize("seed", [3, 4])
def test_repeats_equal_brute_force(spark, seed):
    rows, _ = corpus(seed)
    first, want = {}, set()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - WINDOW + 1):
            if first.setdefault(tuple(words[i : i + WINDOW]), doc_id) != doc_id:
                gone[i : i + WINDOW] = [True] * WINDOW
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want.add((doc_id, len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    got = repeats_removed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


@pytest.mark.parametrize("seed", [10, 11])
def test_texts_taken_together_are_judged_alone(seed):
    texts = [(text or "").encode() for _, text, *_ in corpus(seed)[0]]
    words, bounds = hashed_words(texts)
    together = telling(words, bounds)
    single = [telling(words[begin:end], np.array([0, end - begin])) for begin, end in zip(bounds[:-1], bounds[1:], strict=True)]
    shifts = [(0, begin, begin) for begin in bounds[:-1]]
    for i, got in enumerate(together):
        assert got.tolist() == [int(x) + shift[i] for own, shift in zip(single, shifts, strict=True) for x in own[i]]
    starts = [x + begin for (_, low, high), begin, end in zip(single, bounds[:-1], bounds[1:], strict=True) for x in range(end - begin - WINDOW + 1)
              if not ((low >= x) & (high <= x + WINDOW)).any()]
    assert open_windows(bounds, *together[1:]).tolist() == starts != []


def test_short_texts_share_each_step(monkeypatch):
    texts = [None, "", *(" ".join(f"{i}-{j}" for j in range(60)) for i in range(300))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(302)), pa.array(range(302)), pa.array(texts)], ["doc_id", "version", "text"])
    calls, symbols = [], repeats.symbols
    monkeypatch.setattr(repeats, "symbols", lambda *given: calls.append(1) or symbols(*given))
    assert sum(part.num_rows for part in repeats.outline(iter([batch]))) == 302 and len(calls) < 10


def test_repeated_rows_give_a_row_each(spark):
    draw = random.Random(6)
    passage, other = (" ".join(str(draw.random()) for _ in range(60)) for _ in range(2))
    rows = [(1, passage), (2, "new " + passage), (2, "new " + passage), (2, other), (2, None), (3, other + " end")]
    got = repeats_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 60, 0), (2, 0, 0), (2, 60, 0), (2, 61, 60), (2, 61, 60), (3, 61, 60)]


def test_passages_are_found_in_long_documents(spark):
    rows, passage = corpus(5)
    items = [(1, passage), (2, "words that no document has at all here"), (3, None), (4, ""), (5, passage.upper()), (6, "one two")]
    want = {(row[0], i) for row in rows for i, text in items if text and len(shingles(text) & shingles(row[1])) >= 0.8 * len(shingles(text))}
    want |= {(row[0], 6) for row in rows if b" one two " in b" " + b" ".join((row[1] or "").lower().encode().split()) + b" "}
    got = contaminated(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 6


def test_short_items_are_found_wherever_their_words_follow_each_other(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choice("abcdefg") for _ in range(draw.choice([0, 1, 3, 40, 300])))) for i in range(40)]
    items = [(n * 10 + i, " ".join(draw.choice("ABCDEFGH") for _ in range(n))) for n in range(1, 7) for i in range(5)]
    want = set()
    for doc_id, text in rows:
        words = text.split()
        for item_id, item in items:
            own = item.lower().split()
            if len(own) < 5:
                held = any(words[i : i + len(own)] == own for i in range(len(words)))
            else:
                held = len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item)) and len(words) >= 5
            want |= {(doc_id, item_id)} if held else set()
    got = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == repeats_removed(none).count() == 0
    assert contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
