"""Match a text against a word list without allocating a string for every word."""

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import regex

MIN_STEM_LENGTH = 4

_PREFIX_HASH_BITS = 18


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a single-character regex."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    table = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(
        f"{pattern}+", all_code_points.decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = True
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


class TokenizedText:
    """Text split into runs of letters, with a prefix hash of each (``openings``) for fast lookup."""

    def __init__(self, text: str):
        self._text = text = f" {text}{' ' * MIN_STEM_LENGTH}"
        code_points = to_code_points(text)
        is_letter = character_class(r"[\p{L}\p{M}]")[code_points]
        boundaries = (is_letter[1:] != is_letter[:-1]).nonzero()[0] + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        prefix_indices = np.minimum(
            self._starts + np.arange(MIN_STEM_LENGTH)[:, None], self._ends
        )
        hashes = (
            263 ** np.arange(MIN_STEM_LENGTH)
            @ (code_points * is_letter)[prefix_indices]
        )
        self.openings = hashes & (1 << _PREFIX_HASH_BITS) - 1

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, at: int) -> str:
        return self._text[self._starts[at] : self._ends[at]]


class WordList:
    """A set of terms, each either an exact word or a stem followed by ``*`` for a prefix match."""

    def __init__(self, terms: Iterable[str]):
        self._terms = frozenset(terms)
        self._stem_lengths = {
            len(term) - 1 for term in self._terms if term.endswith("*")
        }
        if min(self._stem_lengths, default=MIN_STEM_LENGTH) < MIN_STEM_LENGTH:
            raise ValueError(f"a stem needs at least {MIN_STEM_LENGTH} letters")
        self._may_open = np.zeros(1 << _PREFIX_HASH_BITS, bool)
        self._may_open[TokenizedText(" ".join(self._terms)).openings] = True

    def __contains__(self, word: str) -> bool:
        return word in self._terms or any(
            f"{word[:n]}*" in self._terms for n in self._stem_lengths
        )

    def find(self, words: TokenizedText) -> list[int]:
        """Return the indices of the words that match a term."""
        candidates = self._may_open[words.openings].nonzero()[0].tolist()
        return [i for i in candidates if words[i] in self]
