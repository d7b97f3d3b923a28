"""Benchmark passages inside training documents, by size-partitioned MinHash.

Test items are partitioned by size. For the items of a partition, a document is
seen as overlapping segments a few times their size, so that a short item still
makes up a good part of the segment that holds it, however long the document.
Segments and items meet if they share one of ``HASHES`` minimum hashes; then
the share of the item's shingles found in the whole document is computed
exactly. A segment has at most four times an item's shingles, so at worst one in
25,000 passages at the threshold and one in 1,000,000 verbatim ones is missed.
Documents are read once and never shuffled: the items are sent to the tasks, in
blocks of at most ``ITEM_BLOCK``.

Defined cases: words and shingles as in :mod:`tidewater.llm.jaccard`; null or
blank items and documents match nothing. An item of fewer than five words is found
wherever its words follow each other. Repeated documents and items match each on
their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import SHINGLE, hashed_words, mix, shingle_hashes, text_blocks

CONTAINED = 80  # per cent of an item's shingles
HASHES = 48
ITEM_BLOCK = 20_000
FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def low_half(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Minimum hashes of test items, by size partition and hash function."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids, self.sets, sizes = [], [], []
        short: dict[int, list[tuple[int, int]]] = {}
        for item, text in items:
            words = hashed_words([text.lower()])[0]
            shingles = np.unique(shingle_hashes(words))
            if 0 < len(words) < SHINGLE:
                short.setdefault(len(words), []).append((int(shingles[0]), item))
            elif len(shingles):
                self.ids.append(item)
                self.sets.append(shingles)
                sizes.append(len(shingles).bit_length())
        self.short = {length: (np.array([h for h, _ in sorted(own)], np.uint64), [item for _, item in sorted(own)]) for length, own in short.items()}
        self.partitions = {}
        for size in set(sizes):
            own = [i for i, n in enumerate(sizes) if n == size]
            least = np.stack([(low_half(self.sets[i])[:, None] * FACTORS).min(axis=0) for i in own])
            order = np.argsort(least, axis=0)
            self.partitions[1 << size] = [(least[order[:, h], h], np.array(own)[order[:, h]]) for h in range(HASHES)]

    def short_items(self, words: np.ndarray) -> list[int]:
        """The items of fewer than five words that a document's words hold."""
        found = []
        for length, (hashes, items) in self.short.items():
            if len(words) >= length:
                found += [items[i] for i in np.flatnonzero(np.isin(hashes, shingle_hashes(words, length)))]
        return found

    def candidates(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs of a block that share a minimum hash.

        A segment is two neighbouring pieces, each as long as the partition's
        largest item, so any such stretch lies in one segment.
        """
        low, found = low_half(shingles), set()
        for piece, hashes in self.partitions.items():
            begins = np.concatenate([np.arange(a, b, piece) for a, b in zip(ends[:-1], ends[1:], strict=True)])
            if not len(begins):
                continue
            owner = np.searchsorted(ends, begins, "right") - 1
            joined = np.append(owner[1:] == owner[:-1], False)
            for factor, (least, items) in zip(FACTORS, hashes, strict=True):
                values = np.minimum.reduceat(low * factor, begins)
                values = np.where(joined, np.minimum(values, np.append(values[1:], 0)), values)
                first, last = np.searchsorted(least, values, "left"), np.searchsorted(least, values, "right")
                for at in np.flatnonzero(first < last):
                    found.update((int(owner[at]), int(i)) for i in items[first[at] : last[at]])
        return found


def finder(index: object):
    """Task function over documents; ``index`` is a broadcast :class:`ItemIndex`."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            docs, found, shares = [], [], []
            names = batch.column("doc_id").to_pylist()
            for first, block in text_blocks(batch.column("text")):
                words, ends = hashed_words([text.lower() for text in block])
                parts = [shingle_hashes(words[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                shingles = np.concatenate(parts)
                for doc in range(len(block) if items.short else 0):
                    for item in items.short_items(words[ends[doc] : ends[doc + 1]]):
                        docs.append(names[first + doc])
                        found.append(item)
                        shares.append(1.0)
                for doc, item in sorted(items.candidates(shingles, np.cumsum([0] + [len(p) for p in parts]))):
                    inside = np.count_nonzero(np.isin(items.sets[item], parts[doc]))
                    if 100 * inside >= CONTAINED * len(items.sets[item]):
                        docs.append(names[first + doc])
                        found.append(items.ids[item])
                        shares.append(inside / len(items.sets[item]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(found, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])
    return find


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every document that holds
    at least ``CONTAINED`` per cent of a test item's shingles."""
    spark = documents.sparkSession
    items = items.filter("item_id is not null and text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    result = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(row.item_id, row.text.encode("utf-8", "replace")) for row in own]))
        found = documents.select("doc_id", "text").mapInArrow(finder(index), "doc_id long, item_id long, containment double")
        result = found if result is None else result.union(found)
    return result
