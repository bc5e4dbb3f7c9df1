"""Fuzzy hashing of 23-bit words using the binary Golay code (23, 12, 7).

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Two words at distance 2 or less are each within distance 1 of some intermediate word, and hence
within distance 4 of that word's codeword. Their lists of codewords within distance 4, which have
1 or 6 entries, therefore always overlap.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
RADIUS = 4
MAX_CODEWORDS = 6

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in ``words`` paired with 12-bit indices of codewords within distance 4."""
    errors = _errors_by_syndrome()[syndromes(words)]
    word_idx, error_idx = np.nonzero(errors >= 0)
    return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> CHECK_BITS


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a table of all error patterns of up to 4 bits, one row per syndrome, padded with -1."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(RADIUS + 1)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    table = np.full((1 << CHECK_BITS, MAX_CODEWORDS), -1)
    pattern_counts = [0] * len(table)
    for pattern, syndrome in zip(
        patterns.tolist(), syndromes(patterns).tolist(), strict=True
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table
