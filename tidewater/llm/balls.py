"""Metric trees that assign points to their nearest codebook entries.

A tree is built from the middle out: about the square root of n anchors, each
far from the others, gather the points around them; neighbouring balls are then
merged up to one root, and balls with many points are built the same way inside.
Every ball caches the sum and the count of its points.

Entries are assigned from the root down. A ball inherits the entries that may
own a point of the ball above it and drops those too far away for any point of
its own. Once one entry is left, it owns the whole ball, whose cached sum and
count are used without a look at the points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF = 48
REACH = 1 << 22  # greatest component for which squared distances are exact


@dataclass
class Ball:
    """Points ``rows[begin:end]`` of a tree lie within ``radius`` of ``center``."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    total: np.ndarray
    inner: tuple[Ball, ...] = ()


def square_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry, exact for whole numbers."""
    p, e = points.astype(np.float64), entries.astype(np.float64)
    return (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)


def around(points: np.ndarray, rows: np.ndarray, inner: tuple[Ball, ...] = ()) -> Ball:
    own = points[rows]
    total = own.sum(axis=0)
    center = total / len(rows)
    return Ball(rows, center, float(np.sqrt(((own - center) ** 2).sum(axis=1).max())), total, inner)


def anchored(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows among anchors; each new one is the point farthest from its own.

    Points nearer to their anchor than half its distance to the new one stay.
    """
    own = points[rows].astype(np.float64)
    anchors, owner = [0], np.zeros(len(rows), np.int64)
    near = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    while len(anchors) ** 2 < len(rows):
        new = int(np.argmax(near))
        if not near[new]:
            break
        apart = np.sqrt(((own[anchors] - own[new]) ** 2).sum(axis=1))
        unsure = np.flatnonzero(near >= apart[owner] / 2)
        gap = np.sqrt(((own[unsure] - own[new]) ** 2).sum(axis=1))
        moved = gap < near[unsure]
        owner[unsure[moved]], near[unsure[moved]] = len(anchors), gap[moved]
        anchors.append(new)
    return [rows[owner == i] for i in range(len(anchors))]


def merged(points: np.ndarray, balls: list[Ball]) -> Ball:
    """Join the two balls that fit into the smallest common one, until one is left."""
    while len(balls) > 1:
        centers, radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])
        width = np.sqrt(np.maximum(square_distances(centers, centers), 0)) + radii[:, None] + radii
        np.fill_diagonal(width, np.inf)
        i, j = sorted(divmod(int(np.argmin(width)), len(balls)))
        pair = balls[i], balls.pop(j)
        balls[i] = around(points, np.concatenate([pair[0].rows, pair[1].rows]), pair)
    return balls[0]


def build(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The tree over whole-number ``points``."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) > LEAF:
        groups = anchored(points, rows)
        if len(groups) > 1:
            return merged(points, [build(points, group) for group in groups])
    return around(points, rows)


def owners(tree: Ball, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[Ball, int | np.ndarray]]:
    """Balls that cover all points once, each with the entry that owns it whole or
    with the entry of each of its points. Ties go to the first entry."""
    waiting = [(tree, np.arange(len(entries)))]
    while waiting:
        ball, able = waiting.pop()
        gap = np.sqrt(((entries[able] - ball.center) ** 2).sum(axis=1))
        able = able[gap <= (gap.min() + 2 * ball.radius) * (1 + 1e-9) + 1e-6]
        if len(able) == 1:
            yield ball, int(able[0])
        elif ball.inner:
            waiting += [(inner, able) for inner in ball.inner]
        else:
            yield ball, able[square_distances(points[ball.rows], entries[able]).argmin(axis=1)]
