"""Vectors compressed to one byte per part, with codebooks learned by k-means.

Vectors become whole numbers, ``floor(scale * x)``, and are cut into equal parts.
Each part position has a codebook, which starts as that part of the vectors with
the smallest ids. A round assigns every part to the nearest entry (ties to the
first) and moves each entry to its parts' mean, rounded down; unused entries stay.
All arithmetic is exact, so results do not depend on how rows are spread.

Vectors are stored in blocks with a metric tree per part, see
:mod:`tidewater.llm.balls`. Trees are built once and serve every round; a task
hands on one sum and count per entry, and only the codebooks reach the driver.

Vectors that are null or empty or hold null or non-finite values take no part, nor
do null ids and vectors of another dimension than that of the smallest id. Repeated rows
count each on their own. Without usable vectors the result is empty.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.balls import REACH, build, owners, square_distances
from tidewater.llm.store import stored

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
BLOCK = 4096


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``vector`` of the usable rows."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter("vec_id is not null and size(embedding) > 0").filter(sound)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def cut(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Rows of vectors as ``parts`` tables of equal width."""
    return matrix.reshape(len(matrix), parts, matrix.shape[1] // parts).swapaxes(0, 1)


def with_trees(parts: int):
    """Pack rows into blocks, each with the metric trees of its parts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(first, BLOCK)
                matrix = rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)
                if np.abs(matrix).max() > REACH:
                    raise ValueError(f"vectors hold values beyond {REACH} after scaling, too great for exact distances")
                trees = pickle.dumps([build(part) for part in cut(matrix, parts)])
                one = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, rows.column(name)) for name in ("vec_id", "label")] + [pa.array([matrix.tobytes()]), pa.array([trees])],
                    ["ids", "labels", "vectors", "trees"])
    return pack


def unpacked(vectors: bytes, codebooks: np.ndarray) -> np.ndarray:
    parts, _, width = codebooks.shape
    return cut(np.frombuffer(vectors, np.int64).reshape(-1, parts * width), parts)


def gathered(codebooks: np.ndarray):
    """Sum and count of the parts that each entry owns, over a task's blocks."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for vectors, trees in zip(batch.column("vectors"), batch.column("trees"), strict=True):
                for part, (points, tree) in enumerate(zip(unpacked(vectors.as_py(), codebooks), pickle.loads(trees.as_py()), strict=True)):
                    for ball, owner in owners(tree, points, codebooks[part]):
                        if isinstance(owner, int):
                            totals[part, owner] += ball.total
                            counts[part, owner] += len(ball.rows)
                        else:
                            np.add.at(totals[part], owner, points[ball.rows])
                            np.add.at(counts[part], owner, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "parts", "total"])
    return gather


def moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    width = codebooks.shape[2]
    sums = (blocks.select("vectors", "trees").mapInArrow(gathered(codebooks), "part long, entry long, parts long, total array<long>")
            .groupBy("part", "entry").agg(F.sum("parts").alias("parts"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
    codebooks = codebooks.copy()
    for row in sums.collect():  # one row per entry at most
        codebooks[row.part, row.entry] = np.array(row.total) // row.parts
    return codebooks


def assigned(codebooks: np.ndarray):
    """Code and error of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, vectors, trees in zip(*[batch.column(name) for name in ("ids", "labels", "vectors", "trees")], strict=True):
                codes, error = np.empty((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, (points, tree) in enumerate(zip(unpacked(vectors.as_py(), codebooks), pickle.loads(trees.as_py()), strict=True)):
                    for ball, owner in owners(tree, points, codebooks[part]):
                        codes[ball.rows, part] = owner
                    error += ((points - codebooks[part][codes[:, part]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])
    return assign


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (a byte per part) and ``error`` (squared
    distance to what the code stands for) of every usable vector, and the
    codebooks, indexed by part, entry and position."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    whole = whole_vectors(vectors, scale)
    first = [row.vector for row in whole.orderBy("vec_id", "vector").limit(entries).collect()]
    dimension = len(first[0]) if first else parts
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} values cannot be cut into {parts} equal parts")
    codebooks = cut(np.array([v for v in first if len(v) == dimension], np.int64).reshape(-1, dimension), parts).copy()
    key, label = (whole.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    blocks = stored(whole.filter(F.size("vector") == dimension).mapInArrow(with_trees(parts), f"ids array<{key}>, labels array<{label}>, vectors binary, trees binary"), "vector-blocks")
    for _ in range(rounds if first else 0):
        codebooks = moved(blocks, codebooks)
    return stored(blocks.mapInArrow(assigned(codebooks), f"vec_id {key}, label {label}, code binary, error long"), "vector-codes"), codebooks


def restored(codes: np.ndarray, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([book[codes[:, i]] for i, book in enumerate(codebooks)], axis=1) / scale


def codebook_hash(codebooks: np.ndarray) -> str:
    """Hash of all entries' components as decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_report(vectors: DataFrame) -> DataFrame:
    """Every vector's code in hexadecimal with its error and that of its label."""
    codes, codebooks = compressed(vectors)
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_hash(codebooks)).alias("codebooks_sha256"))
