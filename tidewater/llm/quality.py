"""Text quality from random-indexing word vectors and a small neural network.

Each word has a fixed sparse random index vector; its word vector is the sum of
those of its neighbours in all documents, summed in the tasks. A document is the mean of its
words' vectors, beside a few ratios over the whole text. A two-layer network,
trained with numpy, turns that into a score, and one temperature, fitted on
training rows held back for it, makes the scores usable as probabilities.

Besides the word itself, its shape (letters, capitals, digits and signs) and how
often the text has used it before count as words, so that vectors say something
about texts whose words were never seen in training.

The network learns from at most ``TRAINING_ROWS`` labelled documents, a sample
that depends on their ids' hashes alone. Every document is scored over its whole
text; null and empty texts too, by the network's answer to an empty document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import hashed_words, mix, text_blocks

TRAINING_ROWS = 6000
BUCKETS, WIDTH, HIDDEN = 1 << 16, 32, 24
NEIGHBOURS = (-2, -1, 1, 2)
REACH, STRETCH = 2, 2048  # words to the farthest neighbour; words summed at once
SUMS = [f"sum_{i}" for i in range(WIDTH)]
RATIOS = 4
FEW = 8  # words that the vector and ratios of a text are drawn to the empty text by
SHAPES = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))


def terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text's terms, as three rows (word, shape, use), and its
    ratios: distinct words, distinct shapes, mean use and length."""
    words, ends = hashed_words([text.lower() for text in texts])
    shapes, _ = hashed_words([text.translate(SHAPES) for text in texts])
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        own, count = words[begin:end], end - begin
        order = np.argsort(own, kind="stable")
        fresh = np.concatenate([[True], own[order][1:] != own[order][:-1]])[:count]
        group = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
        used = np.empty(count, np.int64)
        used[order] = np.arange(count) - group
        share = np.log2(1 + 64 * used / (FEW + np.arange(count))).astype(np.uint64)
        rows = np.stack([own, mix(shapes[begin:end] + np.uint64(1)), mix(share + np.uint64(2))]) % np.uint64(BUCKETS)
        whole = count + FEW
        ratios = [(fresh.sum() + FEW) / whole, len(np.unique(shapes[begin:end])) / whole, used.sum() / whole**2, np.log1p(count) / 10]
        yield rows.astype(np.uint16), np.array(ratios, np.float32)


def index_vectors() -> np.ndarray:
    """Sparse random vectors of ones and minus ones, one per bucket."""
    draw = np.random.default_rng(11)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for _ in range(4):
        vectors[np.arange(BUCKETS), draw.integers(0, WIDTH, BUCKETS)] = draw.choice([-1, 1], BUCKETS)
    return vectors


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors for every bucket in a task's texts.

    Texts are laid end to end, with ``REACH`` words of no vector between them.
    """
    index = np.concatenate([index_vectors(), np.zeros((1, WIDTH))]).astype(np.int32)
    sums, gap = np.zeros((BUCKETS + 1, WIDTH), np.int64), np.full((3, REACH), BUCKETS)
    for batch in batches:
        for _, block in text_blocks(batch.column("text")):
            rows = np.concatenate([gap, *(part for text, _ in terms(block) for part in (text.astype(np.int32), gap))], axis=1)
            for begin in range(0, rows.shape[1] - 2 * REACH, STRETCH):
                part = rows[:, begin : begin + STRETCH + 2 * REACH]
                mixed = index[part[0]] + index[part[1]] + index[part[2]]
                count = len(mixed) - 2 * REACH
                near = sum(mixed[REACH + step : REACH + step + count] for step in NEIGHBOURS)
                own = part[:, REACH : REACH + count].ravel()
                order = np.argsort(own)
                begins = np.flatnonzero(np.diff(own[order], prepend=-1))
                sums[own[order[begins]]] += np.add.reduceat(near[order % count], begins)
    used = np.flatnonzero(sums[:BUCKETS].any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(column) for column in sums[used].T)], ["bucket", *SUMS])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Sums of the neighbours' index vectors for every bucket, at unit length."""
    parts = documents.select("text").mapInArrow(context_sums, ", ".join(["bucket int", *(f"{name} long" for name in SUMS)]))
    sums = parts.groupBy("bucket").agg(*(F.sum(name).alias(name) for name in SUMS)).toArrow()
    vectors = index_vectors() * 0.5
    vectors[sums["bucket"].to_numpy()] += np.stack([sums[name].to_numpy() for name in SUMS], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def document_vector(vectors: np.ndarray, rows: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    pooled = vectors[rows].sum(axis=1) / (rows.shape[1] + FEW)
    return np.concatenate([pooled.ravel(), ratios])


class Network:
    """Two layers with a temperature on the last."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, rounds: int = 500):
        draw = np.random.default_rng(5)
        self.centre, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        size = inputs.shape[1]
        self.weights = [draw.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        held = np.arange(len(labels)) % 5 == 0
        self.fit(inputs[~held], labels[~held], rounds)
        if held.any():
            logits = self.logits(inputs[held])
            choices = np.geomspace(0.25, 8, 60)
            loss = [np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.weights
        return np.tanh((inputs - self.centre) / self.spread @ first + shift) @ second + bias[0]

    def fit(self, inputs: np.ndarray, labels: np.ndarray, rounds: int) -> None:
        scaled = (inputs - self.centre) / self.spread
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for turn in range(1, rounds + 1):
            first, shift, second, bias = self.weights
            hidden = np.tanh(scaled @ first + shift)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second + bias[0], -30, 30))) - labels) / max(len(labels), 1)
            back = np.outer(error, second) * (1 - hidden**2)
            slopes = [scaled.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, np.array([error.sum()])]
            for i, slope in enumerate(slopes):
                mean, square = moments[i]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                self.weights[i] = self.weights[i] - 0.02 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def training_inputs(vectors: object):
    """Task function for the network's inputs; ``vectors`` is a broadcast of :func:`word_vectors`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_vector(vectors.value, *x).astype(np.float64).tobytes() for _, block in text_blocks(batch.column("text")) for x in terms(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "input"])
    return run


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors from all documents, and a network from at most ``rows`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality``; other values than 0 and 1 are
    left out. Without labels, every text scores one half.
    """
    vectors = word_vectors(documents)
    chosen = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(training_inputs(documents.sparkSession.sparkContext.broadcast(vectors)), "doc_id long, label int, input binary").collect())
    sample.sort(key=lambda row: (hash(row.doc_id * 2654435761 % 2**32), row.doc_id))
    inputs = np.array([np.frombuffer(row.input) for row in sample]).reshape(-1, 3 * WIDTH + RATIOS)
    if not len(inputs):
        undecided = Network(np.zeros((1, 3 * WIDTH + RATIOS)), np.array([0.5]), 0)
        undecided.weights = [np.zeros_like(w) for w in undecided.weights]
        return vectors, undecided
    return vectors, Network(inputs, np.array([row.label for row in sample], np.float64))


def quality_score(text: Column, model: object) -> Column:
    """Score between 0 and 1 of each text; ``model`` is a broadcast of :func:`train`."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        vectors, network = model.value
        inputs = [document_vector(vectors, rows, ratios) for _, block in text_blocks(texts) for rows, ratios in terms(block)]
        return pa.array(network.score(np.array(inputs, np.float32).reshape(-1, 3 * WIDTH + RATIOS)), pa.float64())
    return score(text)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def broadcast_model(documents: DataFrame, labels: DataFrame) -> object:
    """A model trained without the labels that are held out."""
    return documents.sparkSession.sparkContext.broadcast(train(documents, labels.filter(~held_out(F.col("doc_id")))))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) of every document."""
    score = quality_score(F.col("text"), broadcast_model(documents, labels))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score one half or more, with all their columns."""
    return documents.filter(quality_score(F.col("text"), broadcast_model(documents, labels)) >= 0.5)
