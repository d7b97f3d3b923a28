"""Packing documents into training sequences without padding.

A document's tokens and an end mark are cut into pieces whose lengths are powers
of two: as many of the greatest length as fit, then one for each binary digit of
the rest. Each piece is a sequence of its own, so no sequence mixes documents and
none needs padding. Pieces of equal length are gathered and written next to each
other, so a trainer that filters one length reads whole batches of one shape.

Tokens are those of the tokenizers library. No token of the vocabulary crosses
white space, so each distinct word goes through the library once, many words in a
call, and texts are put together from the words' ids.

Null and empty texts give the end mark alone. Repeated rows are packed each on
their own; a null id stays null. Long texts are encoded in parts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidewater.llm.store import stored
from tidewater.llm.token_counts import blocks, vocabulary_path

VOCABULARY = "word_bpe_49k.json"
LONGEST = 2048
END = 1
KNOWN_CHARS = 8_000_000
PART_CHARS = 1_000_000
BATCH_TOKENS = 1 << 18

LATIN = "".join(map(chr, range(256)))
LOWER = LATIN.lower().encode("latin-1")
SPACE, LETTER, DIGIT, OTHER = range(4)
KINDS = np.array([SPACE if regex.match(r"\p{White_Space}", c) else LETTER if regex.match(r"\p{L}", c)
                  else DIGIT if regex.match(r"\p{N}", c) else OTHER for c in LATIN], np.uint8)
SPACED = re.compile(r"[^ \t\n\v\f\r]+")
WORD_END = "</w>"
JOINED_WORDS = 1000


def latin_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Where the vocabulary's words start in a Latin-1 text, and the words in lower case.

    Words are runs of letters, single digits, and runs of other characters; the
    contractions 's, 't, 'm, 'd, 're, 've and 'll are words of their own.
    """
    letters = np.frombuffer(text.translate(LOWER) + b"\n\n\n", np.uint8)
    kinds = KINDS[letters]
    solid = kinds != SPACE
    begins = solid.copy()
    begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    marks = np.flatnonzero(begins & (letters == ord("'")))
    second, third = letters[marks + 1], letters[marks + 2]
    short = np.isin(second, list(b"stmd"))
    long = np.logical_or.reduce([(second == a) & (third == b) for a, b in (b"re", b"ve", b"ll")])
    for size, at in ((2, marks[short]), (3, marks[long])):
        begins[at + 1] = False
        begins[at + size] = solid[at + size]
    starts = np.flatnonzero(begins)
    before = np.cumsum(solid, dtype=np.int32)
    ends = np.append(before[starts] - 1, before[-1]).astype(np.int32)
    return starts, pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters[solid])])


class WordEncoder:
    """Ids of texts, with those of words remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark spreads the work
        self.library = Tokenizer.from_file(path)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.last = np.zeros(self.library.get_vocab_size(), bool)
        self.last[[i for token, i in self.library.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def latin(self, text: str) -> bytes | None:
        """The text in Latin-1, if it splits into words by :func:`latin_words`.

        Beyond Latin-1, normalisation and letter case follow rules of their own,
        so there, and around special tokens, what white space separates stays whole.
        """
        if any(token in text for token in self.special):
            return None
        try:
            return text.encode("latin-1")
        except UnicodeEncodeError:
            return None

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of the vocabulary, many at a time: each ends in a token that only ends words."""
        for first in range(0, len(words), JOINED_WORDS):
            some = words[first : first + JOINED_WORDS]
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.int32)
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            flat = ids.tobytes()
            yield from (flat[a:b] for _, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))

    def encode_whole(self, words: list[str]) -> Iterator[bytes]:
        """Ids of what white space separates, one by one."""
        for found in self.library.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(found.ids, np.int32).tobytes()

    def learn(self, words: set[str], encode: Callable[[list[str]], Iterator[bytes]]) -> None:
        """Remember the ids of all ``words``."""
        if self.size > KNOWN_CHARS:
            self.known.clear()
            self.size = 0
        new = list(words.difference(self.known))
        self.known.update(zip(new, encode(new), strict=True))
        self.size += sum(map(len, new))

    def encode_latin(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of Latin-1 texts; each distinct word is looked up once."""
        starts, words = latin_words(b"\n".join(texts))
        if not len(starts):
            return iter([b""] * len(texts))
        coded = words.dictionary_encode()
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), b" ")[0].as_py().decode("latin-1").split(" ")
        self.learn(set(distinct), self.encode_words)
        ids = [self.known[word] for word in distinct]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        placed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))).take(coded.indices)
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        cuts = 4 * placed.offsets.to_numpy()[np.searchsorted(starts, begins)].astype(np.int64)
        flat = placed.values.to_numpy().tobytes()
        return (flat[a:b] for a, b in pairwise(cuts.tolist()))

    def encode_spaced(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of any texts."""
        split = [SPACED.findall(text) for text in texts]
        self.learn(set().union(*split), self.encode_whole)
        return (b"".join(map(self.known.__getitem__, words)) for words in split)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        latin = [self.latin(text) for text in texts]
        quick = list(self.encode_latin([text for text in latin if text is not None]))
        other = list(self.encode_spaced([text for text, own in zip(texts, latin, strict=True) if own is None]))
        quick, other = iter(quick), iter(other)
        return [next(other if own is None else quick) for own in latin]


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut before spaces."""
    begin = 0
    while begin < len(text):
        end = text.find(" ", begin + size)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def token_ids(texts: pa.Array, path: str) -> Iterator[bytes]:
    """Ids of each text of a batch."""
    use = encoder(path)
    for block in blocks(texts):
        pieces = [list(parts(text)) for text in block]
        if max(map(len, pieces), default=0) <= 1:
            yield from use.encode(block)
        else:
            yield from (b"".join(use.encode([part])[0] for part in own) for own in pieces)


def piece_lengths(count: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``count``, greatest first."""
    whole, rest = divmod(count, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def as_batch(rows: list[tuple], ids: list[bytes], length: int, schema: pa.Schema) -> pa.RecordBatch:
    keys, starts, totals = zip(*rows, strict=True)
    ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * length)
    tokens = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
    columns = [pa.array(keys, schema.field("doc_id").type), pa.array(starts, pa.int64()), pa.array([length] * len(ids), pa.int64()), pa.array(totals, pa.int64()), tokens]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def packer(path: str | None, end: int, longest: int):
    """Cut documents into pieces and hand on batches of pieces of one length."""
    mark = np.int32(end).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for key, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), vocabulary_path(path, VOCABULARY)), strict=True):
                ids += mark
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows, pieces = waiting.setdefault(length, ([], []))
                    rows.append((key, start, total))
                    pieces.append(ids[4 * start : 4 * (start + length)])
                    start += length
                    if len(pieces) * length >= BATCH_TOKENS:
                        yield as_batch(rows, pieces, length, schema)
                        del waiting[length]
        for length, (rows, pieces) in sorted(waiting.items()):
            yield as_batch(rows, pieces, length, schema)

    return pack


def packed_sequences(documents: DataFrame, path: str | None = None, end: int = END, longest: int = LONGEST) -> DataFrame:
    """One row per piece: its document, where it starts there, and its ``ids``.

    ``longest`` is a power of two. ``sequence_id`` is unique; its order follows
    length within each written file. The result is stored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")
    key = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.select("doc_id", "text").mapInArrow(
        packer(path, end, longest), f"doc_id {key}, start long, length long, doc_tokens long, ids array<int>")
    return stored(pieces.withColumn("sequence_id", F.monotonically_increasing_id()), "sequences")


def ids_crc32(ids: Column) -> Column:
    """Checksum of a list of ids as little-endian 32-bit integers."""

    @F.arrow_udf(T.LongType())
    def check(lists: pa.Array) -> pa.Array:
        flat = lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        ends = lists.offsets.to_numpy() * 4
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    return check(ids)


def sequence_layout(sequences: DataFrame) -> DataFrame:
    """Where every piece lies, with a checksum instead of its ids."""
    return sequences.select("doc_id", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"), "doc_tokens",
                            "sequence_id", F.lit(0).cast("long").alias("offset"))
