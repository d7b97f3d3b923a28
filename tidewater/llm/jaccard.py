"""Near-duplicate documents: an exact Jaccard join on word shingles.

How links are found, without ever listing all pairs of a group:

1. Texts with equal shingle sets form a class; its least document stands for it.
2. Shingles are hashed into groups. The counts per group make a class a point;
   the overlap of two sets is at most the sum of the lesser coordinates, so
   most pairs are ruled out from their points alone.
3. Classes that share one of ``BANDS`` min-hash keys meet. (Two sets at the
   threshold share none with a chance of 3e-13.) Each meets the least class of
   its key first; a family of near copies is thereby joined with as many
   comparisons as members.
4. All that met one class form its neighbourhood, which so holds every pair that
   shares a key. Neighbourhoods that still span several components are searched
   with a packed R-tree over the points: boxes of members are compared by the
   upper bound of step 2. A first search, on points alone, leaves the members that
   may link to another component; only their full shingle sets are sent on, and
   pairs from boxes that pass are verified on these in a second search. Only links
   that join components leave the task, so at most one less than it has members.
   Large neighbourhoods are split into pairs of slices of bounded size.

Texts and points are never shuffled to find the few that a step needs: a bitmap of
fixed size, sent to every task, sorts out nearly all others where they are read.

Defined cases: A-Z count as lower case; a text with fewer than five words has
one shingle, its whole sequence; a null or blank text has none and is linked
with nothing. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.components import components
from tidewater.llm.store import stored
from tidewater.llm.words import hashed_words, mix, shingle_hashes, text_blocks

THRESHOLD = 80  # per cent
GROUPS = 256
BANDS, ROWS = 40, 3
LEAF, LEAF_SHINGLES = 32, 200_000
SLICE, SLICE_SHINGLES = 4000, 2_000_000
MARKS, MARKS_PER_MAP = 1 << 24, 1 << 15  # bits in all (2 MB), and in each of Spark's bitmaps
FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of a block of texts, and the sorted distinct shingles of each text."""
    for batch in batches:
        for first, block in text_blocks(batch.column("text")):
            words, ends = hashed_words([text.lower() for text in block])
            yield (batch.column("doc_id").slice(first, len(block)),
                   [np.unique(shingle_hashes(words[begin:end])) for begin, end in zip(ends[:-1], ends[1:], strict=True)])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that two similar sets share: each mixes ``ROWS`` minimum hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.uint32(0xFFFFFFFF))
    for begin in range(0, len(low), 4096):
        least = np.minimum(least, (low[begin : begin + 4096, None] * FACTORS).min(axis=0))
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key ^ rows[:, i]) + rows[:, i]
    return key.view(np.int64)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in shingle_sets(batches):
        sizes, low, high, points, keys = [], [], [], [], []
        for shingles in sets:
            sizes.append(len(shingles))
            low.append(int(np.bitwise_xor.reduce(shingles, initial=0)) - 2**63)
            high.append(int(mix(shingles).sum(dtype=np.uint64)) - 2**63)
            points.append(group_counts(shingles).tobytes())
            keys.append(band_keys(shingles) if len(shingles) else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.array(points, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "low", "high", "point", "keys"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in shingle_sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([own.tobytes() for own in sets], pa.binary())], ["id", "shingles"])


def enough(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of that summed size and (at most) that overlap are linked."""
    return 100 * overlap >= THRESHOLD * (sizes - overlap)


@F.pandas_udf(T.BooleanType())
def may_link(one: pd.Series, other: pd.Series) -> pd.Series:
    """Bound on the overlap of two sets from their points."""
    if not len(one):
        return pd.Series([], dtype=bool)
    a = np.frombuffer(b"".join(one), np.int32).reshape(-1, GROUPS)
    b = np.frombuffer(b"".join(other), np.int32).reshape(-1, GROUPS)
    return pd.Series(enough(np.minimum(a, b).sum(axis=1), a.sum(axis=1) + b.sum(axis=1)))


@F.pandas_udf(T.BooleanType())
def linked(one: pd.Series, other: pd.Series) -> pd.Series:
    """The exact test, on full shingle sets."""
    def test(a: bytes, b: bytes) -> bool:
        both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
        both.sort()
        return bool(enough(np.count_nonzero(both[1:] == both[:-1]), len(both)))
    return pd.Series([test(a, b) for a, b in zip(one, other, strict=True)], dtype=bool)


class Leaf:
    """Neighbouring members of a packed tree, with a table of who holds which shingle."""

    def __init__(self, sets: list[np.ndarray]):
        shingles = np.concatenate(sets)
        self.names = np.unique(shingles)
        self.held = np.zeros((len(self.names) + 1, len(sets)), np.uint8)
        self.held[np.searchsorted(self.names, shingles), np.repeat(np.arange(len(sets)), [len(own) for own in sets])] = 1

    def overlap(self, sets: list[np.ndarray]) -> np.ndarray:
        """Common shingles of each member with each of other sets."""
        shingles, starts = np.concatenate(sets), np.cumsum([0] + [len(own) for own in sets[:-1]])
        at = np.searchsorted(self.names, shingles)
        at[self.names[np.minimum(at, len(self.names) - 1)] != shingles] = len(self.names)
        return np.add.reduceat(self.held[at], starts, axis=0, dtype=np.int64).T


class Tree:
    """Points of a neighbourhood, packed into leaves in order of component and size."""

    def __init__(self, members: pd.DataFrame):
        self.members = members.sort_values(["component", "n_shingles", "id"]).reset_index(drop=True)
        self.points = np.frombuffer(b"".join(self.members["point"]), np.int32).reshape(-1, GROUPS)
        self.owner, self.side, self.size = (self.members[c].to_numpy(copy=True) for c in ("component", "side", "n_shingles"))

    def near(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Pairs of leaves, and which of their members may be linked across components.

        A pair is opened only if the lesser upper corners still allow a link. Changes
        of ``owner`` on the way count from the next pair on.
        """
        points, owner, side, size = self.points, self.owner, self.side, self.size
        stretch = np.cumsum(size) // LEAF_SHINGLES
        begins = np.flatnonzero((np.arange(len(size)) % LEAF == 0) | (np.diff(stretch, prepend=-1) > 0))
        ends = np.append(begins[1:], len(size))
        upper, least = np.maximum.reduceat(points, begins), np.minimum.reduceat(size, begins)
        for i, begin in enumerate(begins):
            own = slice(begin, ends[i])
            bound = np.minimum(upper[i], upper[i:]).sum(axis=1)
            for j in i + np.flatnonzero(enough(bound, least[i] + least[i:])):
                other = slice(begins[j], ends[j])
                fit = (owner[own, None] != owner[None, other]) & ((side[own, None] != side[None, other]) | (side[own, None] == 2))
                if fit.any():
                    fit &= enough(np.minimum(points[own, None], points[None, other]).sum(axis=2), size[own, None] + size[None, other])
                    if fit.any():
                        yield own, other, fit


def undecided(members: pd.DataFrame) -> pd.DataFrame:
    """Members whose points allow a link to another component."""
    tree = Tree(members)
    some = np.zeros(len(members), bool)
    for own, other, fit in tree.near():
        some[own] |= fit.any(axis=1)
        some[other] |= fit.any(axis=0)
    return tree.members.loc[some, ["first", "id", "component", "n_shingles"]]


def search_tree(members: pd.DataFrame) -> pd.DataFrame:
    """Links of a neighbourhood that join its components, each verified.

    Members that links found so far connect are not compared again.
    """
    tree = Tree(members)
    sets = [np.frombuffer(own, np.uint64) for own in tree.members["shingles"]]
    ids, owner, size = tree.members["id"].to_numpy(), tree.owner, tree.size
    found, leaf, leaf_of = [], None, None
    for own, other, fit in tree.near():
        if leaf_of != own:
            leaf, leaf_of = Leaf(sets[own]), own
        for a, b in np.argwhere(fit & enough(leaf.overlap(sets[other]), size[own, None] + size[None, other])) + [own.start, other.start]:
            if owner[a] != owner[b]:
                found.append((ids[a], ids[b]))
                owner[owner == owner[b]] = owner[a]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def probably_in(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the ``id`` of ``ids``, and a few others.

    Every id sets one of ``MARKS`` bits. All tasks get these, so rows stay where
    they are; with very many ids, more other rows pass.
    """
    def mark(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS)) + 1

    maps = (ids.select(mark("id").alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")))
    bit = F.bitmap_bit_position(mark(column))
    byte = F.conv(F.hex(F.substr("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(mark(column)) == F.col("map")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def shingle_table(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and full shingle set of at least the documents in ``ids``."""
    rows = probably_in(documents.select("doc_id", "text"), "doc_id", ids)
    return stored(rows.mapInArrow(full_sets, "id long, shingles binary"), "sets")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are linked."""
    sets = shingle_table(documents, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").filter(linked("one", "other")).select("a", "b")


def in_slices(members: DataFrame, slices: Column) -> DataFrame:
    """Members of the neighbourhoods that span several components, once for each
    pair of slices (``i``, ``j``) that they take part in."""
    mixed = (members.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(slices).cast("int").alias("slices"))
             .filter("low != high").select("first", "slices"))
    count = F.col("slices")
    return (members.join(mixed, "first")
            .withColumn("own", F.pmod(F.xxhash64("id"), count).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), count - 1)))
            .withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with"),
                          "side": F.when(F.col("own") == F.col("with"), 2).when(F.col("own") < F.col("with"), 0).otherwise(1)})
            .drop("own", "with", "slices"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the least document that links lead to, itself included.
    """
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, low long, high long, point binary, keys array<long>"),
        "sketches")
    same = ["n_shingles", "low", "high"]
    classes = sketches.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"))
    members = stored(sketches.select("doc_id", *same).join(classes, same, "left")
                     .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")
    first = members.filter("doc_id = class_id").select(F.col("doc_id").alias("id"))

    keyed = sketches.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last").drop("last")
    meeting = stored(keyed.join(shared, "key").select("first", "id").distinct().join(first, "id", "left_semi"), "meeting")
    points = stored(probably_in(sketches.select(F.col("doc_id").alias("id"), "n_shingles", "point"), "id", meeting), "points")
    point_a = points.select(F.col("id").alias("a"), F.col("point").alias("point_a"))
    point_b = points.select(F.col("id").alias("b"), F.col("point").alias("point_b"))
    star = (meeting.filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
            .join(point_a, "a").join(point_b, "b").filter(may_link("point_a", "point_b")).select("a", "b"))
    links = stored(verified(stored(star, "pairs"), documents), "links")
    found = components(links)

    placed = meeting.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    group = ["first", "i", "j"]
    unsettled = stored(in_slices(placed, F.count("*") / SLICE).join(points, "id").groupBy(group)
                       .applyInPandas(undecided, "first long, id long, component long, n_shingles long").distinct(), "unsettled")
    sets = shingle_table(documents, unsettled)
    slices = F.greatest(F.count("*") / SLICE, F.sum("n_shingles") / SLICE_SHINGLES)
    across = stored(in_slices(unsettled, slices).join(points, ["id", "n_shingles"]).join(sets, "id").groupBy(group)
                    .applyInPandas(search_tree, "a long, b long"), "across")
    if not across.isEmpty():
        found = components(links.union(across))
    class_of = found.select(F.col("node").alias("class_id"), "component")
    return members.join(class_of, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
