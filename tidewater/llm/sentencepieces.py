"""Encoding text into the pieces of a SentencePiece model, and back.

Spaces become a visible mark and text is cut into marked words, and these where
letters meet other characters, if no piece of the model crosses such a place. The
distinct words of a block of documents are sorted and walked as a trie: the forward
state of a prefix (its best last piece) is shared by every word below it, so common
prefixes are scored once. Documents are then put together from the words' ids.
No word is kept for the next block.

The model must be of the byte-pair kind, where a path of pieces is best exactly
when each adjacent pair is; see :mod:`tidewater.llm.bpe`. Runs of several
spaces, whose pieces all score alike, are left to the library.
Null and empty texts give no ids and decode to empty texts. A mark that a text
itself holds comes back as a space; everything else is restored.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.token_counts import blocks, vocabulary_path
from tidewater.llm.tries import TrieEncoder

MODEL = "piece_bpe_32k.model"
MARK = "▁"
LETTERS = re.compile(r"[^\W\d_²]+")
BLOCK_CHARS = 1_000_000


def as_letters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def letter_kinds() -> np.ndarray:
    """Whether each code point is the mark (0), a letter (1) or something else (2)."""
    kinds = np.full(sys.maxunicode + 1, 2, np.uint8)
    for run in LETTERS.finditer(np.arange(len(kinds), dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")):
        kinds[run.start() : run.end()] = 1
    kinds[ord(MARK)] = 0
    return kinds


def word_starts(letters: np.ndarray, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words start in joined texts that start at the places ``texts``.

    A word is a run of one kind with the marks before it, or marks alone.
    """
    kind = kinds[letters]
    starts = np.zeros(len(letters), bool)
    starts[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != 0)
    starts[texts] = True
    return np.flatnonzero(starts)


class PieceCodec:
    """Ids of texts and texts of ids for one model file."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in every]
        self.ids = {pieces[i]: i for i in every
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        letters, starts = as_letters("".join(self.ids)), np.cumsum([0, *map(len, self.ids)])[:-1]
        kinds = letter_kinds()
        #: Ways to cut marked text, the finest first: letters apart from all else, or words.
        self.kinds = next((own for own in (kinds, np.minimum(kinds, 1)) if len(word_starts(letters, starts, own)) == len(starts)), None)
        if self.kinds is None:
            raise ValueError("the model has pieces that cross words")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.encoder = TrieEncoder({p: -model.get_score(i) for p, i in self.ids.items()})
        self.id_of = np.array([self.ids.get(name, -1) for name in self.encoder.names], np.int32)
        text_of = [b"" if model.is_control(i) else pieces[i].replace(MARK, " ").encode() for i in every]
        for b, i in enumerate(self.byte_ids):
            text_of[i] = bytes([b])
        self.text_of = pa.array(text_of, pa.binary())

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Ids of marked words, given as code points."""
        ends = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1] // 4
        letters = np.frombuffer(words.buffers()[2], np.uint32)[: ends[-1]]
        begins, ends = ends[:-1], ends[1:]
        marks = np.flatnonzero(letters == ord(MARK))
        before = np.searchsorted(marks, ends) - np.searchsorted(marks, begins)
        bare = before < ends - begins
        spaced = np.flatnonzero((before > 1) | ~bare)
        inner = begins + np.where(bare, np.maximum(before - 1, 0), before)  # a word keeps one mark, more of them are a run
        order = pc.sort_indices(words).to_numpy()
        last, used = self.encoder.encode(letters, inner[order], ends[order])
        for begin, end, whole in zip(begins[spaced].tolist(), inner[spaced].tolist(), ends[spaced].tolist(), strict=True):
            end += end < whole and bool(used[end])  # the word's own mark stands alone, so it joins the run
            run = self.run_of_marks(end - begin)
            at = begin - 1 + np.cumsum([len(piece) for piece in run])
            used[begin:end] = False
            last[at], used[at] = [self.encoder.places[piece] for piece in run], True
        ids = self.id_of[last[used]]
        count = np.cumsum(used)
        if len(ids) and ids.min() < 0:
            ids, widths = self.with_bytes(ids, letters[used])
            count = np.append(0, np.cumsum(widths))[count]
        return pa.ListArray.from_arrays(pa.array(np.append(0, count[ends - 1]), pa.int32()), pa.array(ids))

    def run_of_marks(self, length: int) -> list[str]:
        return self.model.encode(" " * (length - 1), out_type=str) if length > 1 else [MARK]

    def with_bytes(self, ids: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each id below 0 by those of its letter's bytes; also how many ids each became."""
        other = ids < 0
        raw = [letter.encode() for letter in letters[other].tobytes().decode("utf-32-le")]
        widths = np.ones(len(ids), np.int64)
        widths[other] = [len(letter) for letter in raw]
        wide = np.repeat(ids, widths)
        wide[wide < 0] = np.array(self.byte_ids, np.int32)[np.frombuffer(b"".join(raw), np.uint8)]
        return wide, widths

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text; each distinct word is encoded once."""
        marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        begins = np.cumsum([0, *map(len, marked)])
        letters = as_letters("".join(marked))
        if not len(letters):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        starts = word_starts(letters, begins[:-1][np.diff(begins) > 0], self.kinds)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(letters)) * 4), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        placed = self.encode_words(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(np.searchsorted(starts, begins))), placed.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, from one look-up of all their pieces."""
        found = self.text_of.take(ids.values)
        _, places, letters = found.buffers()
        if not len(found):
            return [""] * len(ids)
        ends = np.frombuffer(places, np.int32)[ids.offsets.to_numpy()]
        texts = [letters[a:b].to_pybytes().decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return [text[1:] if text.startswith(" ") else text for text in texts]


@cache
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def piece_ids(text: Column, path: str | None = None) -> Column:
    """Array of the ids that the model gives the text, without begin or end."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        use = codec(vocabulary_path(path, MODEL))
        return pa.concat_arrays([use.encode(block) for block in blocks(texts, BLOCK_CHARS)])

    return encode(text)


def text_of_pieces(ids: Column, path: str | None = None) -> Column:
    """The text that a list of ids stands for; null gives an empty text."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        use = codec(vocabulary_path(path, MODEL))
        return pa.array(use.decode(lists), pa.string())

    return decode(ids)


def encoded_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    encoded = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("piece_ids", piece_ids(F.col("text"), path))
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (text_of_pieces(F.col("piece_ids"), path) == F.col("text")).alias("restored"),
    )
