"""Exact token counts of texts and of all their prefixes.

A text is split into the tokenizer's words; each distinct word is encoded once
by the prefix recurrence of :mod:`tidewater.llm.bpe`, which gives the number of
tokens at every one of its prefixes. Sums over words then answer how long a
text is in tokens, where it must be cut to fit a budget, and what any prefix
costs, without encoding anything again.

Null texts count as empty. Repeated rows are counted each on their own.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bpe import PrefixEncoder, prefix_counts

VOCABULARY = "byte_bpe_50k.json"
BUDGET = 1024
KNOWN_WORDS = 1_000_000
BLOCK_CHARS = 4_000_000

#: How byte-level vocabularies of this family split text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: The same split for texts of ASCII characters only, where it is quicker.
ASCII_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def words_of(text: str) -> list[str]:
    return (ASCII_WORDS if text.isascii() else WORDS).findall(text)


def byte_letters() -> dict[str, str]:
    """Printable stand-in of each byte in the vocabulary file -> that byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): chr(b) for b in shown}
    return letters | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens of whole texts and of their character prefixes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.encoder = PrefixEncoder(
            {"".join(letters[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items()
             if all(c in letters for c in token)}
        )
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict[str, int] = {}

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of each character prefix of one word."""
        raw = word.encode("utf-8", "replace")
        counts = prefix_counts(self.encoder.last_tokens(raw.decode("latin-1")))
        ends = accumulate((len(c.encode("utf-8", "replace")) for c in word), initial=0)
        return [counts[end] for end in ends]

    def learn(self, new: set[str]) -> None:
        """Remember the number of tokens of words not seen before."""
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
        raw = {word.encode("utf-8", "replace").decode("latin-1"): word for word in new}
        for letters, last in self.encoder.each(raw):
            count, end = 0, len(letters)
            while end:
                end -= len(last[end])
                count += 1
            self.known[raw[letters]] = count

    def count_words(self, words: list[str]) -> list[int]:
        try:
            return [self.known[word] for word in words]
        except KeyError:
            self.learn(set(words))
            return [self.known[word] for word in words]

    def segments(self, text: str) -> list[str]:
        """Ordinary texts at even places, special tokens between them."""
        return self.special.split(text) if self.special else [text]

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return sum(self.count_words(words_of(text)))
        parts = self.segments(text)
        return len(parts) // 2 + sum(sum(self.count_words(words_of(p))) for p in parts[::2])

    def plain_prefixes(self, text: str) -> list[int]:
        """Tokens of every prefix of a text without special tokens.

        A prefix may split into other words than the whole text where it ends
        in white space that the next word would take, or inside a contraction.
        """
        counts, before, previous = [0], 0, ""
        for word in words_of(text):
            inner = self.word_prefixes(word)
            if previous.isspace() and word[0].isspace():
                whole = self.word_prefixes(previous + word[0])[-1]
                inner[1] = whole - self.word_prefixes(previous)[-1]
            if word in ("'re", "'ve", "'ll"):
                inner[2] = 2
            total = self.word_prefixes(word)[-1]
            counts += [before + n for n in inner[1:-1]] + [before + (inner[-1] if len(word) == 1 else total)]
            before += total
            previous = word
        return counts

    def prefixes(self, text: str) -> list[int]:
        """Tokens of every character prefix, as encoding it alone would give."""
        counts, parts = [0], self.segments(text)
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            base = counts[-1]
            inner = self.plain_prefixes(parts[i] + special[:-1])
            counts += [base + n for n in inner[1:]]
            if special:
                counts.append(base + self.count(parts[i]) + 1)
        return counts

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest prefix that takes
        at most ``budget`` tokens."""
        if self.special is not None and self.special.search(text):
            n = self.count(text)
            return n, len(text) if n <= budget else max(i for i, m in enumerate(self.prefixes(text)) if m <= budget)
        return self.measure_words(text, words_of(text), budget)

    def measure_words(self, text: str, words: list[str], budget: int) -> tuple[int, int]:
        counts = self.count_words(words)
        n = sum(counts)
        if n <= budget:
            return n, len(text)
        over = bisect_right(list(accumulate(counts)), budget)
        first = max(0, over - 1)
        base = sum(counts[:first])
        near = self.plain_prefixes("".join(words[first : over + 2]))
        return n, sum(map(len, words[:first])) + max(i for i, m in enumerate(near) if base + m <= budget)

    def measure_all(self, texts: list[str], budget: int) -> list[tuple[int, int]]:
        """:meth:`measure` for many texts, whose new words are learned together."""
        split = [None if self.special is not None and self.special.search(text) else words_of(text) for text in texts]
        new = set().union(*(words for words in split if words)).difference(self.known)
        if new:
            self.learn(new)
        return [self.measure(text, budget) if words is None else self.measure_words(text, words, budget)
                for text, words in zip(texts, split, strict=True)]

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that takes at most ``budget`` tokens."""
        return self.measure(text, budget)[1]


def blocks(texts: pa.Array, chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Texts of a batch (null: empty) in lists of about ``chars`` characters."""
    block, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    yield block


@cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def vocabulary_path(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_length(text: Column, budget: int = BUDGET, path: str | None = None) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars``: the size of the text in
    tokens, and the characters of its longest prefix within ``budget``."""
    kind = T.StructType().add("n_tokens", T.LongType()).add("fitting_chars", T.LongType())

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary_path(path, VOCABULARY))
        sizes = [size for block in blocks(texts) for size in count.measure_all(block, budget)]
        tokens, fitting = [n for n, _ in sizes], [chars for _, chars in sizes]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"])

    return measure(text)


def prefix_token_counts(text: Column, path: str | None = None) -> Column:
    """Array whose element i is the number of tokens of the first i characters."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def store(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary_path(path, VOCABULARY))
        return pa.array([count.prefixes(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return store(text)


def fits(prefixes: Column, budget: Column | int) -> Column:
    """Length of the longest prefix within ``budget``, from stored counts."""
    inside = F.transform(prefixes, lambda n, i: F.when(n <= budget, i))
    return F.array_max(inside)


def document_token_counts(documents: DataFrame, limit: int = BUDGET, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit``."""
    measured = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_length(F.col("text"), limit, path).alias("size"),
    )
    return measured.select("doc_id", "n_bytes", "size.n_tokens", (F.col("size.n_tokens") > limit).alias("over_limit"), "size.fitting_chars")
