"""Byte-pair encoding as a forward recurrence over prefixes.

The encoding of a prefix ends in exactly one token, and a sequence of tokens
is an encoding exactly when each adjacent pair is what encoding the pair's
joined text gives. So the last token of every prefix follows from the last
tokens of shorter prefixes, in time linear in the text, and prefixes that two
words share are computed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

KNOWN_PAIRS = 500_000
KNOWN_ENDINGS = 500_000


class PrefixEncoder:
    """Encodes words with merges ranked by the token they make (lower first)."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.starts = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self._endings: dict[str, tuple[str, list[str]]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._halves: dict[str, tuple[str, str]] = {}

    def halves(self, token: str) -> tuple[str, str] | None:
        """What the last merge that makes a token joins; none for one character."""
        if len(token) == 1:
            return None
        found = self._halves.get(token)
        if found is None:
            parts = list(token)
            while len(parts) > 2:
                ranked = [(self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
                at = min(ranked)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self._halves[token] = (parts[0], parts[1])
        return found

    def adjacent(self, left: str, right: str) -> bool:
        """:meth:`stay_apart`, remembered."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= KNOWN_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        The merges next to the border are undone, last one first. If the two
        symbols at the border could ever be merged before the merge just undone,
        encoding would have done so.
        """
        ranks, before = self.ranks, math.inf
        while True:
            if ranks.get(left + right, math.inf) < before:
                return False
            one, other = self.halves(left), self.halves(right)
            if one is None and other is None:
                return True
            if other is None or (one is not None and ranks[left] > ranks[right]):
                before, left = ranks[left], one[1]
            else:  # of equal merges the left one comes first
                before, right = ranks[right] + 0.5, other[0]

    def ending(self, text: str) -> tuple[str, list[str]]:
        """The longest end of ``text`` that can still grow into a token, and the
        tokens that ``text`` ends in, longest first."""
        open_end = next(text[i:] for i in range(len(text) + 1) if text[i:] in self.starts)
        tokens = [text[i:] for i in range(len(text)) if text[i:] in self.ranks]
        if len(self._endings) >= KNOWN_ENDINGS:
            self._endings.clear()
        self._endings[text] = found = (open_end, tokens)
        return found

    def extend(self, word: str, last: list[str], ends: list[str], done: int) -> None:
        """Fill ``last[i]``, the final token of ``word[:i]``, for i > ``done``.

        ``ends[i]`` is the part of ``word[:i]`` that later tokens may begin in.
        """
        del last[done + 1 :], ends[done + 1 :]
        endings, pairs, end = self._endings, self._pairs, done
        open_end = ends[done]
        for letter in word[done:]:
            end += 1
            text = open_end + letter
            open_end, tokens = endings.get(text) or self.ending(text)
            found = letter
            for token in tokens:
                begin = end - len(token)
                if not begin:
                    found = token
                    break
                apart = pairs.get((last[begin], token))
                if apart or (apart is None and self.adjacent(last[begin], token)):
                    found = token
                    break
            last.append(found)
            ends.append(open_end)

    def each(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Words in sorted order, each with the last tokens of its prefixes.

        Sorted words walk their trie depth-first: what a word shares with the
        one before it is not computed again. The list is reused; copy to keep.
        """
        last, ends, previous = [""], [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous, strict=False):
                if a != b:
                    break
                shared += 1
            self.extend(word, last, ends, shared)
            previous = word
            yield word, last

    def last_tokens(self, word: str) -> list[str]:
        last = [""]
        self.extend(word, last, [""], 0)
        return last

    @staticmethod
    def trace(last: list[str]) -> list[str]:
        """The tokens of the whole word, walked back from its end."""
        tokens, end = [], len(last) - 1
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]


def prefix_counts(last: list[str]) -> list[int]:
    """Number of tokens of every prefix, the empty one first."""
    counts = [0]
    for end in range(1, len(last)):
        counts.append(counts[end - len(last[end])] + 1)
    return counts
