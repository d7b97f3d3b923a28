"""Proofs of a Merkle manifest against trees built in plain Python."""

import hashlib
import random

import pytest

from tidewater.llm.manifest import audited, proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, path int, hash string, size string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def grown(hashes):
    """Top hash, and per leaf the joined siblings before and after, level by level."""
    ways, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for way, i in zip(ways, places, strict=True):
            first = i // 8 * 8
            way.append(("".join(hashes[first:i]), "".join(hashes[i + 1 : first + 8])))
        places = [i // 8 for i in places]
        hashes = [digest("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
    return hashes[0], ways


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {name: grown([leaf(*row[:5]) for row in trees[name]]) for name in names}
    root, above = grown([tops[name][0] for name in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        for row, way in zip(trees[name], tops[name][1], strict=True):
            folded = leaf(*row[:4], row[5])
            for before, after in way + upper:
                folded = digest(before + folded + after)
            out.append((row[0], leaf(*row[:5]), tops[name][0], root, digest("".join(b + a for b, a in way + upper)), folded, folded == root))
    return out


def made_up(sizes):
    """Rows of one language per size, shuffled, some altered on their way."""
    draw, rows = random.Random(5), []
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 3
            text = draw.choice([None, "", f"Text {i} Größe", f"text {i}"])
            rows.append((i, draw.choice([None, "web"]), lang, draw.choice([None, 5]), text, text and text.lower(), 1, "x", None))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 700, None: 9, "": 1, "de": 64, "é": 65, "z": 8},
    {f"lang{i:02}": 1 + i % 3 for i in range(20)},
    {"en": 1}, {None: 513},
])
def test_audit_equals_plain_trees(spark, sizes):
    rows = made_up(sizes)
    got = audited(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(None, "a", "en", 1, "x", "x", 1, "", ""), (None, "a", "en", 1, "y", "y", 1, "", ""), *[(7, "a", "en", 1, "z", "Z", 1, "", "")] * 3]
    got = audited(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))
    assert proofs(spark.createDataFrame([], SCHEMA)).count() == 0
