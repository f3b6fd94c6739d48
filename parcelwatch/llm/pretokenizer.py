"""Normalize texts and split them into words before BPE merging.

The ``tokenizers`` library supports any tokenizer, but processes one text at a time. This module adds a much faster
vectorized path for the common configuration that lowercases words and drops whitespace. Character classes still come
from the library, so both paths agree even if the library and Python use different Unicode versions.
"""

import json
import re
import sys
import unicodedata
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from parcelwatch.llm.arrays import binary_array, sizes_to_offsets

# Byte-level tokenizers map visible Latin-1 bytes to themselves and all other bytes to characters starting at U+0100.
_PLACEHOLDER_CHARS = map(chr, count(256))
BYTE_TO_UNICODE = [
    chr(byte) if chr(byte).isprintable() and byte != 32 else next(_PLACEHOLDER_CHARS)
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

# The lowercase word configuration that enables the vectorized path, as it appears in a tokenizer file.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNKNOWN, _SPACE, _LETTER, _NUMBER, _SIGN = range(5)


class PretokenizedTexts(NamedTuple):
    """Dictionary-encoded words as UTF-8 bytes. Text ``i`` has ``distinct[choices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    choices: np.ndarray
    offsets: np.ndarray


def unspell(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


class Pretokenizer:
    """Applies normalization and pre-tokenization. Each ``added`` token is preserved unchanged as a single word."""

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict, added: list[str]):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        config = {
            "normalizer": normalizer,
            "pre_tokenizer": pre_tokenizer,
            "model": empty_model,
        }
        self._steps = Tokenizer.from_str(json.dumps(config))
        if any(len(self._pieces(token)) < 2 for token in added):
            raise ValueError(
                "added tokens that could also be ordinary words are not supported"
            )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )
        pipeline = (normalizer or {}).get("normalizers"), pre_tokenizer.get(
            "pretokenizers"
        )
        self._has_word_recipe = pipeline == (_WORD_NORMALIZERS, _WORD_SPLITTERS)
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._plain: set[str] = set()

    def split(self, texts: pa.Array) -> PretokenizedTexts:
        # Splitting on a capturing group puts the added tokens at odd indices.
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        words, offsets = (
            self._split_together if self._has_word_recipe else self._split_one_by_one
        )(split_texts)
        encoded = words.dictionary_encode()
        return PretokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )

    def _split_one_by_one(
        self, split_texts: list[list[str]]
    ) -> tuple[pa.Array, np.ndarray]:
        words, offsets = [], [0]
        for parts in split_texts:
            for i, part in enumerate(parts):
                words += (
                    [part.encode()]
                    if i % 2
                    else map(unspell, self._pieces(self._normalize(part)))
                )
            offsets.append(len(words))
        return pa.array(words, pa.large_binary()), np.array(offsets)

    def _split_together(
        self, split_texts: list[list[str]]
    ) -> tuple[pa.Array, np.ndarray]:
        tagged_parts = [
            (part, i % 2) for parts in split_texts for i, part in enumerate(parts)
        ]
        parts = [
            (part if is_added else self._lower(part)).encode()
            for part, is_added in tagged_parts
        ]
        starts = sizes_to_offsets([len(part) + 1 for part in parts])
        buffer = b" ".join([*parts, b""])

        char_classes = self._byte_kinds(buffer)
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(buffer) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[:-1] |= (char_classes == _NUMBER) & (data & 0xC0 != 0x80)
        for contraction in re.finditer(_CONTRACTIONS.encode(), buffer):
            if is_boundary[contraction.start()]:
                is_boundary[contraction.start() + 1], is_boundary[contraction.end()] = (
                    False,
                    True,
                )
        for part_idx in np.flatnonzero([is_added for _, is_added in tagged_parts]):
            start = starts[part_idx]
            end = starts[part_idx + 1] - 1
            is_boundary[start:end], char_classes[start] = False, _SIGN
            is_boundary[[start, end]] = True

        bounds = np.flatnonzero(is_boundary)
        is_word = char_classes[bounds[:-1]] != _SPACE
        text_starts = starts[
            sizes_to_offsets([len(text_parts) for text_parts in split_texts])
        ]
        return binary_array(buffer, bounds).filter(is_word), np.searchsorted(
            bounds[:-1][is_word], text_starts
        )

    def _lower(self, text: str) -> str:
        """Normalize text, using ``str.lower`` when it is guaranteed to match the library.

        Whitespace may be left unnormalized because splitting drops it.
        """
        if text.isascii():
            return text.lower()
        unchecked_chars = set(text) - self._plain
        if all(map(self._is_plain, unchecked_chars)) and unicodedata.is_normalized(
            "NFC", text
        ):
            self._plain |= unchecked_chars
            return text.lower()
        return self._normalize(text)

    def _is_plain(self, character: str) -> bool:
        # Python lowercases capital sigma based on its position in the word; the library does not.
        is_supported = character != "Σ" and unicodedata.category(character) != "Cn"
        return is_supported and self._normalize(character) in (character.lower(), " ")

    def _byte_kinds(self, buffer: bytes) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        ascii_classes = self._kinds_of(np.arange(128)).tobytes() + bytes(
            [_UNKNOWN] * 128
        )
        char_classes = np.frombuffer(buffer.translate(ascii_classes), np.uint8).copy()
        non_ascii_idx = np.flatnonzero(char_classes == _UNKNOWN)
        non_ascii_bytes = np.frombuffer(buffer, np.uint8)[non_ascii_idx]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_idx] = self._kinds_of(code_points)[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            # Doubling the character between two letters gives a different word count for each character class.
            n_words = len(self._pieces(f"a{chr(code_point) * 2}a"))
            self._kinds[code_point] = {1: _LETTER, 2: _SPACE, 3: _SIGN, 4: _NUMBER}[
                n_words
            ]
        return self._kinds[code_points]

    def _normalize(self, text: str) -> str:
        normalizer = self._steps.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pieces(self, text: str) -> list[str]:
        return [word for word, _ in self._steps.pre_tokenizer.pre_tokenize_str(text)]
