"""Exact top-k inner products, with vectors grouped into buckets by length.

Vectors become whole numbers, ``floor(scale * x)``, so scores are exact. They
are sorted by length into buckets; the bucket of the longest vectors gives each
query a first threshold. For another bucket, that threshold and the bucket's
greatest length set the least cosine a vector needs there. Above one, the
bucket is skipped; if it is high, only vectors whose value in the query's
strongest coordinate can reach it are looked at; else those long enough. The
scores of what is left are computed, and each bucket hands on its best k.

Queries and buckets meet as blocks of bounded size, never as pairs of rows. Which
blocks meet is settled from their greatest lengths and least thresholds alone, so
a bucket that cannot help is never sent, and each bucket is a join key of its own.
Vectors that are null, empty, or hold null or non-finite values take no part;
only vectors of equal dimension are compared. Ties go to the smaller id. Repeated
rows count once; of different vectors with one id, the greatest is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

SCALE = 1024
BUCKET, QUERIES = 4096, 256
SHARP = 0.6  # least cosine from which one coordinate rules out more than length
BLOCK = "dimension int, part long, longest double, ids binary, vectors binary"


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, integer ``vector`` and ``length`` of the usable rows, one per id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.filter("vec_id is not null and size(embedding) > 0").filter(sound)
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
             .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    return whole.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))


def packer(size: int):
    """Pack sorted rows into blocks of at most ``size`` vectors of a dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ids = batch.column("length").to_numpy(), batch.column("vec_id").to_numpy()
            flat, ends = batch.column("vector").flatten().to_numpy().astype(np.float64), batch.column("vector").offsets.to_numpy()
            ends = ends - ends[0]
            dims = np.diff(ends)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                for k in range(0, len(rows), size):
                    own = rows[k : k + size]
                    matrix = flat[(ends[own][:, None] + np.arange(dim))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), pa.array([int(ids[own[0]])]), pa.array([float(lengths[own].max())]), pa.array([ids[own].tobytes()]), pa.array([matrix.tobytes()])],
                        ["dimension", "part", "longest", "ids", "vectors"])
    return pack


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Bucket:
    """One block of vectors, longest first, with its coordinates sorted on demand."""

    def __init__(self, ids: bytes, vectors: bytes, dimension: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(-1, dimension)
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        order = np.argsort(-self.lengths, kind="stable")
        self.ids, self.vectors, self.lengths = self.ids[order], self.vectors[order], self.lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """Places of the vectors that may score ``least`` or more."""
        length = float(np.sqrt(query @ query))
        if least <= 0 or not length:
            return slice(None)
        cosine = least / (length * max(self.lengths[0], 1e-300)) * (1 - 1e-9)
        if cosine > 1:
            return slice(0, 0)
        if cosine < SHARP:
            return slice(0, int(np.searchsorted(-self.lengths, -least / length * (1 - 1e-9), "right")))
        focus = int(np.argmax(np.abs(query)))
        if focus not in self.sorted:
            order = np.argsort(self.units[:, focus])
            self.sorted[focus] = order, self.units[order, focus]
        order, values = self.sorted[focus]
        own = query[focus] / length
        spread = np.sqrt((1 - cosine**2) * (1 - min(1.0, own**2))) + 1e-9
        low = -1.0 if own < -cosine else cosine * own - spread
        high = 1.0 if own > cosine else cosine * own + spread
        return order[np.searchsorted(values, low, "left") : np.searchsorted(values, high, "right")]


def search(k: int):
    """Best k of each query of a block within a bucket, at or above its threshold."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                bucket = Bucket(row.ids, row.vectors, row.dimension)
                queries = np.frombuffer(row.query_vectors, np.float64).reshape(-1, row.dimension)
                names = np.frombuffer(row.query_ids, np.int64)
                least = np.frombuffer(row.least, np.float64) if row.least is not None else np.full(len(names), -np.inf)
                found = []
                for name, query, floor in zip(names, queries, least, strict=True):
                    places = bucket.candidates(query, floor)
                    ids, scores = bucket.ids[places], bucket.vectors[places] @ query
                    fit = (scores >= floor) & (ids != name)
                    ids, scores = best(ids[fit], scores[fit], k)
                    found.append(pd.DataFrame({"query_id": name, "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(found)
    return run


def thresholds(k: int):
    """Each query's k-th best score in one bucket, minus infinity if it has fewer."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            least = []
            for row in frame.itertuples(index=False):
                ids = np.frombuffer(row.ids, np.int64)
                names = np.frombuffer(row.query_ids, np.int64)
                scores = np.frombuffer(row.query_vectors, np.float64).reshape(-1, row.dimension) @ np.frombuffer(row.vectors, np.float64).reshape(-1, row.dimension).T
                scores[names[:, None] == ids] = -np.inf
                least.append((np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(names), -np.inf)).tobytes())
            yield frame[["dimension", "query_part"]].assign(least=least, lowest=[np.frombuffer(x, np.float64).min() for x in least])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best
    rows of ``vectors`` for each row of ``queries``, a row never for itself."""
    buckets = stored(whole_numbers(vectors, scale).repartitionByRange(F.col("length").desc(), "vec_id")
                     .sortWithinPartitions(F.desc("length")).mapInArrow(packer(BUCKET), BLOCK), "buckets")
    asked = stored(whole_numbers(queries, scale).mapInArrow(packer(QUERIES), BLOCK), "queries").select(
        "dimension", F.col("part").alias("query_part"), F.col("longest").alias("query_longest"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    longest = buckets.groupBy("dimension").agg(F.max_by("part", "longest").alias("part"))
    first = stored(asked.join(buckets.join(longest, ["dimension", "part"]), "dimension")
                   .mapInPandas(thresholds(k), "dimension int, query_part long, least binary, lowest double"), "thresholds")
    block = ["dimension", "query_part"]
    reach = F.col("query_longest") * F.col("longest") * (1 + 1e-9) >= F.col("lowest")
    meeting = (asked.select(*block, "query_longest").join(first.select(*block, "lowest"), block)
               .join(buckets.select("dimension", "part", "longest"), "dimension").filter(reach).select(*block, "part"))
    blocks = meeting.join(asked, block).join(first, block).join(buckets.hint("merge"), ["dimension", "part"])
    found = blocks.mapInPandas(search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
