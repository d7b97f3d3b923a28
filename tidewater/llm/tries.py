"""Byte-pair encoding of many words at once.

Words are put into a trie, whose levels are worked through from the root with
all prefixes of one length together. The forward state of a prefix, its last
token and the end that later tokens may begin in, is found once for all words
below it; see :mod:`tidewater.llm.bpe` for the recurrence. What stays in memory
are the steps and pairs of tokens met so far, as numbers, and no words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidewater.llm.bpe import PrefixEncoder

KNOWN_KEYS = 2_000_000
LONG_WORD = 100  # letters; longer words are few, and encoded one by one
LETTER_BITS = 21
NONE = 0  # the empty text, and any letter that no token begins with


class Answers:
    """A function of whole numbers whose results are remembered in arrays."""

    def __init__(self, answer: Callable[[int], int]):
        self.answer = answer
        self.forget()

    def forget(self) -> None:
        self.keys = np.array([np.iinfo(np.int64).max])
        self.values = np.zeros(1, np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        new = np.unique(keys[self.keys[at] != keys])
        if len(new):
            if len(self.keys) > KNOWN_KEYS:
                self.forget()
                new = np.unique(keys)
            places = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, places, new)
            self.values = np.insert(self.values, places, [self.answer(key) for key in new.tolist()])
            at = np.searchsorted(self.keys, keys)
        return self.values[at]


class TrieEncoder:
    """Encodes words with merges ranked by the token they make (lower first).

    Tokens and their beginnings are known by their place in ``names``.
    """

    def __init__(self, ranks: dict[str, float]):
        self.single = PrefixEncoder(ranks)
        self.names = sorted(self.single.starts)
        self.places = {name: i for i, name in enumerate(self.names)}
        self.sizes = np.array([len(name) for name in self.names], np.int32)
        self.longest = np.array([self.ending_token(name) for name in self.names], np.int32)
        self.shorter = np.array([self.ending_token(name[1:]) for name in self.names], np.int32)
        self.step = Answers(self.open_end)
        self.apart = Answers(self.stay_apart)

    def ending_token(self, text: str) -> int:
        """The longest token that ``text`` ends in."""
        while text and text not in self.single.ranks:
            text = text[1:]
        return self.places[text]

    def open_end(self, key: int) -> int:
        """The longest end of a beginning and one more letter that can still grow into a token."""
        text = self.names[key >> LETTER_BITS] + chr(key & (1 << LETTER_BITS) - 1)
        while text not in self.places:
            text = text[1:]
        return self.places[text]

    def stay_apart(self, key: int) -> int:
        """Whether two tokens stay apart when their joined text is encoded."""
        left, right = key >> LETTER_BITS, key & (1 << LETTER_BITS) - 1
        return left == NONE or self.single.stay_apart(self.names[left], self.names[right])

    def encode(self, letters: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words ``letters[begins[i]:ends[i]]``, given as code points.

        Neighbours share the work on what they begin with, so words should be sorted.
        Returns two arrays as long as ``letters``: the last token of the prefix that
        ends at each place, and whether the encoding of the whole word has it.
        """
        last, used = np.zeros(len(letters), np.int32), np.zeros(len(letters), bool)
        long = ends - begins > LONG_WORD
        for begin, end in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
            tokens = self.single.trace(self.single.last_tokens(letters[begin:end].tobytes().decode("utf-32-le")))
            at = begin - 1 + np.cumsum([len(token) for token in tokens])
            last[at], used[at] = [self.places.get(token, NONE) for token in tokens], True
        some = ~long & (ends > begins)
        begins, ends = begins[some], ends[some]
        self.fill(letters, begins, ends, last)
        at = ends - 1
        while len(at):
            used[at] = True
            at = at - np.maximum(self.sizes[last[at]], 1)
            inside = at >= begins
            at, begins = at[inside], begins[inside]
        return last, used

    def fill(self, letters: np.ndarray, begins: np.ndarray, ends: np.ndarray, last: np.ndarray) -> None:
        """Find the last token of every prefix, those of one length together."""
        at, above, states, depth = begins, np.zeros(len(begins), np.int64), np.zeros(1, np.int32), 0
        while len(at):
            depth += 1
            letter = letters[at].astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (letter[1:] != letter[:-1]) | (above[1:] != above[:-1])
            first = np.flatnonzero(new)
            states = self.step(states[above[first]].astype(np.int64) << LETTER_BITS | letter[first])
            above = np.cumsum(new) - 1
            last[at] = self.last_token(states, letter[first], at[first], depth, last)[above]
            at = at + 1
            inside = at < ends
            at, ends, above = at[inside], ends[inside], above[inside]

    def last_token(self, states: np.ndarray, letter: np.ndarray, at: np.ndarray, depth: int, last: np.ndarray) -> np.ndarray:
        """Last tokens of prefixes of ``depth`` letters that end ``at`` places."""
        found = np.full(len(at), -1, np.int32)
        open_, token = np.arange(len(at)), self.longest[states]
        while True:
            some = token != NONE
            open_, token = open_[some], token[some]
            if not len(open_):
                break
            size = self.sizes[token]
            fits = size == depth
            inner = np.flatnonzero(~fits)
            left = last[at[open_[inner]] - size[inner]].astype(np.int64)
            fits[inner] = self.apart(left << LETTER_BITS | token[inner])
            found[open_[fits]] = token[fits]
            open_, token = open_[~fits], self.shorter[token[~fits]]
        alone = np.flatnonzero(found < 0)
        found[alone] = self.step(letter[alone])
        return found
