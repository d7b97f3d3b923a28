"""Codes and codebooks equal those of k-means without trees."""

import random

import numpy as np
import pytest

from tidewater.llm.balls import build, owners, square_distances
from tidewater.llm.vector_codes import code_report, codebook_hash, compressed, restored
from tidewater.shipping import ship_package, ship_package_code

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(vectors, parts, entries, rounds):
    """Codebooks, codes and errors of whole-number vectors in order of their ids."""
    points = np.array(vectors).reshape(len(vectors), parts, -1)
    books = points[:entries].copy()
    for last in [False] * rounds + [True]:
        gaps = ((points[:, None] - books) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=1)
        for p in range(0 if last else parts):
            for e in set(codes[:, p].tolist()):
                own = points[codes[:, p] == e, p]
                books[e, p] = own.sum(axis=0) // len(own)
    return books.swapaxes(0, 1), codes, gaps.min(axis=1).sum(axis=1)


def made_up(count, width=8):
    draw = random.Random(3)
    centers = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + draw.gauss(0, 0.1))) for x in centers[i % 9]], draw.choice([None, 1, 2])) for i in range(count)]
    return rows + [(count + i, rows[i % 3][1], 1) for i in range(60)]


@pytest.mark.parametrize("entries", [12, 256])
def test_codes_equal_plain_rounds(spark, entries):
    rows = made_up(1500)
    odd = [(9000, None, 1), (9001, [], 1), (9002, [1.0] * 7 + [None], 1), (9003, [float("nan")] * 8, 1), (9004, [float("-inf")] * 8, 1), (None, [0.0] * 8, 1), (9005, [1.0] * 4, 1)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA).repartition(3)
    codes, books = compressed(frame, entries=entries)
    want, own, errors = plain([[int(x * 1024 // 1) for x in v] for _, v, _ in rows], 4, entries, 4)
    assert (books == want).all()
    got = {r.vec_id: (list(r.code), r.error, r.label) for r in codes.collect()}
    assert got == {row[0]: (code, error, row[2]) for row, code, error in zip(rows, own.tolist(), errors.tolist(), strict=True)}
    back = restored(own, books)
    assert np.abs(back - np.array([v for _, v, _ in rows])).max() < 2


def test_report_adds_up_errors_by_label(spark):
    rows = made_up(300)
    found = code_report(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect()
    books, codes, errors = plain([[int(x * 1024 // 1) for x in v] for _, v, _ in rows], 4, 256, 4)
    sums = {}
    for (_, _, label), error in zip(rows, errors.tolist(), strict=True):
        sums[label] = sums.get(label, 0) + error
    assert {tuple(r) for r in found} == {(i, bytes(c).hex(), e, sums[label], codebook_hash(books)) for (i, _, label), c, e in
                                         zip(rows, codes.astype(np.uint8).tolist(), errors.tolist(), strict=True)}


def test_few_repeated_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [0.5] * 4, None, "", 1)] * 3 + [(2, [0.25] * 4, None, "", 1)], SCHEMA)
    assert sorted((r.vec_id, r.code, r.error) for r in code_report(frame).collect()) == [(1, "00000000", 0)] * 3 + [(2, "03030303", 0)]
    assert code_report(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        compressed(frame, parts=3)


def test_whole_balls_are_owned_and_cover_all_points():
    draw = np.random.default_rng(1)
    points = (draw.normal(size=(2000, 2)) * 30 + draw.integers(0, 5, (2000, 1)) * 2000).astype(np.int64)
    entries = np.array([[i * 2000] * 2 for i in range(5)] + [[4000, 4000]])
    owner, whole = np.full(2000, -1), 0
    for ball, own in owners(build(points), points, entries):
        assert (owner[ball.rows] == -1).all() and (ball.total == points[ball.rows].sum(axis=0)).all()
        owner[ball.rows] = own
        whole += len(ball.rows) * isinstance(own, int)
    assert (owner == square_distances(points, entries).argmin(axis=1)).all() and whole > 1000


def test_codes_after_jobs_that_ship_their_functions_by_value(spark):
    ship_package_code()
    ship_package(spark)
    frame = spark.createDataFrame([(*row, "x", 1) for row in made_up(300)], SCHEMA)
    assert code_report(frame).count() == 360
