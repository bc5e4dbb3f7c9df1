"""Batch text tokenization using a ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from viewloom.llm.arrays import ragged_range

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_WORD_LENGTH = 10_000

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=2)
def encoder_for(tokenizer_json: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return Encoder(tokenizer_json)


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges across the space before a word, so each distinct word in a
    batch is encoded once by ``tiktoken`` with the same merges, which is over ten times faster.
    Other tokenizers, and texts with a special token or oversized word, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None
        spec = json.loads(tokenizer_json)
        self._special = [token["content"].encode() for token in spec["added_tokens"]]
        self._words = None
        if ranks := _extract_merge_ranks(spec):
            self._words = tiktoken.Encoding(
                "words",
                pat_str=BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must be valid UTF-8."""
        if self._words is None:
            return [self._encode_whole(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (
            data[:-1] == 0x20
        ) & _IS_WORD_START_BYTE[data[1:]]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        oversized_starts = word_offsets[:-1][np.diff(word_offsets) > MAX_WORD_LENGTH]
        fallback_indices = set(
            (np.searchsorted(text_offsets, oversized_starts, side="right") - 1).tolist()
        )
        fallback_indices |= {
            i
            for i, text in enumerate(texts)
            for token in self._special
            if token in text
        }
        if fallback_indices:
            encoded = self.encode(
                [b"" if i in fallback_indices else text for i, text in enumerate(texts)]
            )
            for i in fallback_indices:
                encoded[i] = self._encode_whole(texts[i])
            return encoded

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, token_offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[word_indices]
        batch_ids = ids[
            np.repeat(token_offsets[word_indices], token_counts)
            + ragged_range(token_counts)
        ]
        bounds = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(batch_ids, bounds[1:-1])

    def _encode_words(
        self, words: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the word boundary offsets into them.

        Consecutive words with a leading space can be encoded in a single call. The first word of
        a text has no such space, so it starts a new call.
        """
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        content = words.buffers()[2].to_pybytes()[: offsets[-1]]
        data = np.frombuffer(content + b" ", np.uint8)
        word_starts = offsets[:-1]
        has_prefix_space = (
            (data[word_starts] == 0x20)
            & _IS_WORD_START_BYTE[data[word_starts + 1]]
            & (np.diff(offsets) > 1)
        )
        span_starts = [0, *word_starts[~has_prefix_space].tolist()]
        spans = zip(span_starts, [*span_starts[1:], len(content)], strict=True)
        encode = self._words.encode_to_numpy
        ids = np.hstack(
            [
                encode(content[start:end].decode(), disallowed_special=())
                for start, end in spans
            ]
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )

    def _encode_whole(self, text: bytes) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if byte != 0x20 and chr(byte).isprintable()
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    to_latin1 = {256 + i: byte for i, byte in enumerate(non_printable)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *to_latin1]), *merged_tokens]
    vocab = model["vocab"]
    if (
        not vocab.keys() >= set(tokens)
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        token.translate(to_latin1).encode("latin-1"): vocab[token] for token in tokens
    }
