"""Dense feature extraction for the toxicity classifier."""

import string
from bisect import bisect_left
from functools import cache

import numpy as np
import regex

from viewloom.llm.words import WordList, TokenizedText, character_class, to_code_points

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = frozenset("""
    you your yours yourself tu toi vous votre du dich dir dein deine euch tú usted ustedes vosotros
    """.split())
# Leetspeak digits and symbols, mapped to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
FEATURES = (
    "lexicon_hits",
    "different_hits",
    "lexicon_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

_DEOBFUSCATION_TABLE = str.maketrans(dict.fromkeys(string.punctuation) | LEETSPEAK_MAP)
_OBFUSCATION_CHAR_PATTERN = f"[{''.join(LEETSPEAK_MAP)}*._-]"
_REPEATED_LETTER_PATTERN = regex.compile(r"(\p{L})\1{2,}")


def toxic_features(data: bytes, lexicon: WordList) -> list[float]:
    """Compute ``FEATURES`` over an entire UTF-8 text. An empty text yields all zeros."""
    text = data.decode(errors="replace")
    code_points = to_code_points(text)
    lower_text = text.lower()
    words = TokenizedText(lower_text)
    hit_positions = lexicon.find(words)
    pronoun_positions = _get_second_person_word_list().find(words)

    obfuscated_words = _find_obfuscated_words(lower_text)
    normalized_pairs = (
        (
            word,
            _REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE)),
        )
        for word in obfuscated_words
    )
    obfuscated_hits = [
        normalized
        for word, normalized in normalized_pairs
        if normalized in lexicon and normalized not in word
    ]

    hit_count = len(hit_positions) + len(obfuscated_hits)
    word_count = len(words) or 1
    char_count = len(text) or 1
    return [
        hit_count,
        len({words[i] for i in hit_positions}.union(obfuscated_hits)),
        hit_count / word_count,
        len(pronoun_positions) / word_count,
        _compute_proximity_score(hit_positions, pronoun_positions),
        np.count_nonzero(character_class(r"\p{Lu}")[code_points]) / char_count,
        (data.count(b"!") + data.count(b"?")) / char_count,
        np.count_nonzero(character_class(r"[\p{P}\p{S}]")[code_points]) / char_count,
        len(obfuscated_words) / word_count,
        len(obfuscated_hits),
    ]


@cache
def _get_second_person_word_list() -> WordList:
    return WordList(SECOND_PERSON_PRONOUNS)


def _find_obfuscated_words(text: str) -> list[str]:
    """Find words with an obfuscation character before a letter, or a letter three times in a row."""
    text = text.replace("\n", " ") + "  "
    words = []
    word_end = 0
    code_points = to_code_points(text)
    chars = code_points[:-2]
    next_chars = code_points[1:-1]
    is_candidate = character_class(_OBFUSCATION_CHAR_PATTERN)[chars] | (
        chars == next_chars
    ) & (chars == code_points[2:])
    for pos in (
        (is_candidate & character_class(r"\p{L}")[next_chars]).nonzero()[0].tolist()
    ):
        if pos >= word_end:
            word_end = text.index(" ", pos)
            words.append(text[text.rfind(" ", 0, pos) + 1 : word_end])
    return words


def _compute_proximity_score(
    hit_positions: list[int], pronoun_positions: list[int]
) -> float:
    """Return 1 / the minimum word distance from a lexicon hit to a pronoun; 0 if either is absent."""
    distances = (
        abs(pronoun_pos - hit_pos)
        for hit_pos in hit_positions
        for i in [bisect_left(pronoun_positions, hit_pos)]
        for pronoun_pos in pronoun_positions[max(i - 1, 0) : i + 1]
    )
    return 1 / max(min(distances, default=float("inf")), 1)
