"""Removal of passages that repeat across documents, by recompression.

Words are named by their hashes, and a few rounds shrink each text: a run of
one symbol becomes that symbol, whatever its length (so a window that cuts the
run sees the same name), then neighbouring symbols are paired. Which
neighbours pair depends on the names alone, and a new symbol is named by the
hash of its parts, so all tasks give the same name to the same content without
a shared dictionary, and equal passages get equal symbols inside. Each symbol
remembers the stretch of words that decided it. A window that contains the whole
stretch of a symbol found in one text only cannot repeat; the rest are verified
by the hashes of the windows themselves.

Spark finds the shared symbols and the first document of each repeated window
with grouped aggregates and joins; no group of rows is gathered in a task. Those
that make up more than a thousandth of all rows are at most a thousand; their
rows stay where they are.

Defined cases: words are what ASCII white space separates, unchanged; a null or
blank text has none, and the hash of its kept words is that of an empty text.
Equal texts are judged like any others: all but the first lose what repeats.
Every input row gives one row. Rows with one ``doc_id`` are the same document to
each other, so they lose only what smaller ids hold, whether their texts are equal
or not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import BASE, hashed_words, mix, shingle_hashes, text_blocks

WINDOW = 50
ROUNDS = 7
FREQUENT = 1000  # a value is frequent if it has more than this fraction of all rows
NOWHERE = 1 << 40
BLOCK_BYTES = 100_000  # short texts are taken together up to this size


def symbols(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols of several texts, and the stretch of words that decides each.

    The texts' words lie behind each other in ``words``; each text begins and ends
    at neighbouring ``bounds``. Symbols of different texts never meet: a stretch
    reaching beyond its text's ends is placed out of every window.
    """
    name, low, high = words.copy(), np.arange(len(words)), np.arange(1, len(words) + 1)
    edge = np.zeros(len(words) + 1, bool)  # where a text's first symbol is, and the end
    edge[bounds] = True
    for turn in range(rounds):
        whole = edge[:-1] & edge[1:]  # a text of one symbol stays as it is
        if whole.all():
            break
        begins = np.flatnonzero(edge[:-1] | np.append(True, name[1:] != name[:-1]))
        if len(begins) < len(name):
            name, low, high = name[begins], np.minimum.reduceat(low, begins), np.maximum.reduceat(high, begins)
            edge, whole = np.append(edge[begins], True), whole[begins]
        second = (mix(name + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        pairs = np.append(~second[:-1] & second[1:], False) & ~edge[1:]
        taken = np.append(False, pairs[:-1])
        alone = ~(pairs | taken | whole)
        at = np.flatnonzero(alone & second)
        low[at] = np.where(edge[at], -NOWHERE, np.minimum(low[at], low[at - 1]))
        at = np.flatnonzero(alone & ~second)
        high[at] = np.where(edge[at + 1], NOWHERE, np.maximum(high[at], high.take(at + 1, mode="clip")))
        at = np.flatnonzero(pairs)
        name[at] = mix(name[at] * BASE + name[at + 1] + np.uint64(turn))
        low[at], high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        name, low, high, edge = name[~taken], low[~taken], high[~taken], np.append(edge[:-1][~taken], True)
    return name, low, high


def telling(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols whose whole stretch fits into a window of their text."""
    name, low, high = symbols(words, bounds)
    fit = np.flatnonzero(high - low <= WINDOW)
    fit = fit[np.diff(bounds)[np.searchsorted(bounds, low[fit], "right") - 1] >= WINDOW]
    return name[fit], low[fit], high[fit]


def open_windows(bounds: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Starts of the texts' windows that hold none of the given stretches."""
    change = np.zeros(bounds[-1] + 1, np.int64)
    # No window starts in the last words of a text. What a stretch rules out
    # before its own text are such places, too.
    np.add.at(change, np.maximum(bounds[1:] - WINDOW + 1, bounds[:-1]), 1)
    np.add.at(change, bounds[1:], -1)
    np.add.at(change, np.maximum(high - WINDOW, 0), 1)
    np.add.at(change, low + 1, -1)
    return np.flatnonzero(np.cumsum(change[:-1]) == 0)


def by_text(values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """``values`` at ascending ``places`` among the words, cut into one array per text."""
    return np.split(values, np.searchsorted(places, bounds[1:-1]))


def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and distinct telling symbols of each text, and whether it has
    windows without such a symbol (in periodic text)."""
    for batch in batches:
        sizes, hashes, names, blind = [], [], [], []
        for _, block in text_blocks(batch.column("text"), BLOCK_BYTES):
            hashes.extend(hashlib.sha256(b" ".join(text.split())).hexdigest() for text in block)
            words, bounds = hashed_words(block)
            name, low, high = telling(words, bounds)
            sizes.extend(np.diff(bounds).tolist())
            names.extend(np.unique(own).view(np.int64) for own in by_text(name, low, bounds))
            found = open_windows(bounds, low, high)
            blind.extend(len(own) > 0 for own in by_text(found, found, bounds))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(sizes, pa.int64()), pa.array(hashes), pa.array(names, pa.list_(pa.int64())), pa.array(blind)],
            ["doc_id", "version", "n_words", "words_sha256", "names", "blind"])


def candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text without a symbol that only this text has.

    ``shared`` lists the symbols of a text that other documents have as well, so a
    symbol listed for one text is listed for every text that has it.
    """
    for batch in batches:
        starts, hashes = [], []
        for first, block in text_blocks(batch.column("text"), BLOCK_BYTES):
            words, bounds = hashed_words(block)
            name, low, high = telling(words, bounds)
            own = ~np.isin(name.view(np.int64), batch.column("shared").slice(first, len(block)).flatten().to_numpy())
            found = open_windows(bounds, low[own], high[own])
            starts.extend((own - begin).astype(np.int32) for own, begin in zip(by_text(found, found, bounds), bounds[:-1], strict=True))
            hashes.extend(by_text(shingle_hashes(words, WINDOW)[found].view(np.int64), found, bounds))
        kept = pa.array([len(s) > 0 for s in starts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), batch.column("text"), pa.array(starts, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))],
            ["doc_id", "version", "text", "starts", "hashes"]).filter(kept)


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that the windows starting at ``repeated`` cover."""
    for batch in batches:
        removed, texts = [], []
        for text, repeated in zip(batch.column("text"), batch.column("repeated"), strict=True):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            change = np.zeros(len(words) + 1, np.int64)
            starts = repeated.values.to_numpy()
            change[starts] += 1
            change[starts + WINDOW] -= 1
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            texts.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "version", "n_removed", "kept"])


def in_several(rows: DataFrame, value: str) -> DataFrame:
    """The rows whose ``value`` several documents hold, with the ``first`` of these."""
    shared = stored(rows.groupBy(value).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                    .filter("first != last").drop("last"), f"shared_{value}")
    frequent = F.col("n") > (shared.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    often = F.broadcast(shared.filter(frequent).drop("n"))
    rest = rows.join(often, value, "left_anti").join(shared.filter(~frequent).drop("n"), value)
    return rest.unionByName(rows.join(often, value))


def repeats_removed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (null where nothing
    was removed, else the words left) with ``kept_sha256`` of every document."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    outlines = stored(
        texts.mapInArrow(outline, "doc_id long, version long, n_words long, words_sha256 string, names array<long>, blind boolean"), "outlines")
    first = outlines.groupBy("words_sha256").agg(F.min("doc_id").alias("first"))
    sizes = outlines.select("doc_id", "version", "n_words", "words_sha256").join(first, "words_sha256")
    long_first = outlines.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    names = long_first.select("doc_id", F.explode("names").alias("name"))
    blind = long_first.filter("blind").select("doc_id", F.lit(None).cast("long").alias("name"))
    shared = (in_several(names, "name").select("doc_id", "name").union(blind)
              .groupBy("doc_id").agg(F.collect_set("name").alias("shared")))
    candidates = stored(
        texts.join(shared, "doc_id")
        .mapInArrow(candidate_windows, "doc_id long, version long, text string, starts array<int>, hashes array<long>"), "windows")

    row = ["doc_id", "version"]
    windows = candidates.select(*row, F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(*row, "w.starts", "w.hashes")
    repeated = in_several(windows, "hashes").filter("first < doc_id").groupBy(row).agg(F.collect_set("starts").alias("repeated"))
    cut = (candidates.select(*row, "text").join(repeated, row).mapInArrow(without_repeats, "doc_id long, version long, n_removed long, kept string")
           .groupBy(row).agg(F.first("n_removed").alias("n_removed"), F.first("kept").alias("kept")))

    copy = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= WINDOW)
    kept = F.when(copy, "").otherwise(F.col("kept"))
    return sizes.join(cut, row, "left").select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        kept.alias("kept"), F.when(kept.isNull(), F.col("words_sha256")).otherwise(F.sha2(kept, 256)).alias("kept_sha256"))
