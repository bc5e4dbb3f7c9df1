"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def min_id_by_component(fingerprints, max_distance=3):
    """Map each id to the smallest id in its connected component.

    ``fingerprints`` maps ids to unsigned fingerprints. Two ids share an edge if the Hamming
    distance between their fingerprints is at most ``max_distance``.
    """
    ids = sorted(fingerprints)
    hashes = np.array([fingerprints[key] for key in ids], np.uint64)
    labels = {}
    for start in range(len(ids)):
        frontier = [start]
        while frontier:
            if ids[node := frontier.pop()] not in labels:
                labels[ids[node]] = ids[start]
                frontier += np.flatnonzero(
                    np.bitwise_count(hashes ^ hashes[node]) <= max_distance
                ).tolist()
    return labels


def remove_repeated_spans(texts, width):
    """Return the remaining bytes and removed (start, length) spans of each input, in order."""
    seen, results = set(), []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (window := text[start : start + width]) in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [(match.start(), len(match[0])) for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                bytes(b for b, masked in zip(text, mask, strict=True) if not masked),
                spans,
            )
        )
    return results


def maximal_repeats(texts, width):
    """Map each repeated substring that cannot be extended on either side to its occurrences."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def context_differs(positions, offset):
        context = {
            texts[n][i + offset] if 0 <= i + offset < len(texts[n]) else ~n
            for n, i in positions
        }
        return len(context) > 1

    return {
        text: positions
        for text, positions in occurrences.items()
        if context_differs(positions, -1) and context_differs(positions, len(text))
    }


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using dynamic programming over all item subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        options = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                bins, load = best[subset ^ 1 << i]
                options.append(
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
        best.append(min(options))
    return best[-1][0]


def exact_nearest_neighbours(vectors, query_id, count):
    """Return the top ``count`` (id, score) pairs by inner product from an id-to-vector mapping."""
    ids = [key for key in vectors if key != query_id]
    scores = (np.array([vectors[key] for key in ids], float) * vectors[query_id]).sum(
        axis=1
    )
    return sorted(zip(ids, scores.tolist(), strict=True), key=lambda p: (-p[1], p[0]))[
        :count
    ]
