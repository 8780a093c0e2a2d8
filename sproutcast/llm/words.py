"""Vectorized conversion of text batches to arrays of code points or word hashes.

A *word* is a run of letters, digits and combining marks in the NFC-normalized, case-folded text. Chinese characters
and Japanese kana, which are written without spaces, count as one word each.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sproutcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_byte_buffers,
    iter_chunk_slices,
    mix64,
)

# Arrays of about this many characters fit in the CPU cache.
TEXT_CHUNK_SIZE = 1 << 18

# From Hiragana to the end of the CJK Unified Ideographs block.
_CJK_CODE_POINTS = range(0x3040, 0xA000)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class RaggedArray(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.bounds) - 1))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def text_portions(column: pa.Array, per_text: int = 16) -> Iterator[list[str]]:
    """Yield chunks of whole texts from a non-null column, counting ``per_text`` bytes of overhead for each text.

    Invalid UTF-8 bytes are decoded as replacement characters.
    """
    texts = RaggedArray(*to_byte_buffers(column))
    for chunk in iter_chunk_slices(np.diff(texts.bounds) + per_text, TEXT_CHUNK_SIZE):
        yield [
            str(texts.row(index), "utf-8", "replace")
            for index in range(chunk.start, chunk.stop)
        ]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_character_table(categories: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    # Only the first four Unicode planes contain scripts.
    allowed_codes = [
        code
        for code in range(0x40000)
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[allowed_codes] = allowed_codes
    return table


def normalize_code_points(texts: Sequence[str], categories: str) -> RaggedArray:
    """Return the code points of the case-folded texts, with a 0 separator before each text and after the last.

    Characters outside the given major Unicode ``categories`` are also mapped to 0.
    """
    normalized = [unicodedata.normalize("NFC", text).casefold() for text in texts]
    codes = _build_character_table(categories).take(
        to_code_points(" ".join(["", *normalized, ""]))
    )
    return RaggedArray(codes, sizes_to_offsets([len(text) + 1 for text in normalized]))


def _compute_powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base)) * np.uint64(pow(int(base), -1, 2**64))


_cached_powers = cache(_compute_powers)


def get_modular_powers(count: int, base: np.uint64 = GOLDEN_GAMMA) -> np.ndarray:
    """Return the first ``count`` powers of an odd ``base`` modulo 2^64, starting at exponent 0."""
    return (
        _cached_powers(base, 2 * TEXT_CHUNK_SIZE)[:count]
        if count <= 2 * TEXT_CHUNK_SIZE
        else _compute_powers(base, count)
    )


def hash_words(texts: Sequence[str]) -> RaggedArray:
    """Compute a 64-bit hash for each word in each text."""
    codes, bounds = normalize_code_points(texts, "LMN")
    in_word = codes != 0
    is_joinable = in_word & (
        codes - np.uint32(_CJK_CODE_POINTS.start) >= len(_CJK_CODE_POINTS)
    )
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    before_starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    prefix_sums = np.cumsum(codes * get_modular_powers(len(codes)))
    hashes = (prefix_sums[ends] - prefix_sums[before_starts]) * get_modular_powers(
        len(codes), _GOLDEN_GAMMA_INVERSE
    )[before_starts]
    return RaggedArray(mix64(hashes), np.searchsorted(before_starts, bounds))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes
