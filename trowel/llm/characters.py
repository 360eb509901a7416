"""Vectorized conversion of text batches to arrays of code points and word hashes."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trowel.llm.arrays import mix64, lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, treating null as empty."""
    return [
        text or b"" for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. A newline is appended to each text as a separator."""
    decoded = [text.decode(errors="replace") + "\n" for text in utf8_texts(texts)]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in decoded])


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def folded_characters() -> np.ndarray:
    """Return a code point lookup table that lowercases letters, digits and combining marks and maps separators to 0."""
    characters = all_characters()
    is_word_char = np.strings.isalnum(characters)
    is_word_char[
        [
            point
            for point in range(0x20000)
            if unicodedata.category(chr(point)) in ("Mn", "Mc")
        ]
    ] = True
    table = np.where(is_word_char, characters.view(np.uint32), 0)
    uppercase_points = np.flatnonzero(is_word_char & np.strings.isupper(characters))
    table[uppercase_points] = [ord(chr(point).lower()[0]) for point in uppercase_points]
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)


def hash_spans(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each span from one start to the next. Trailing zeros do not affect the hash."""
    powers, inverses = _powers(max(len(values), 5 << 18))
    return mix64(
        np.add.reduceat(values * powers[: len(values)], starts) * inverses[starts]
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``window_size`` values."""
    powers, inverses = _powers(max(len(values), 5 << 18))
    prefix_sums = np.insert(np.cumsum(values * powers[: len(values)]), 0, 0)
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverses[
        : len(prefix_sums) - window_size
    ]


def split_words_from_code_points(points: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the output of ``code_points`` into case-insensitive runs of letters and digits."""
    folded = folded_characters().take(points)
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Words(
        hash_spans(folded, starts), ends - starts, np.searchsorted(starts, offsets)
    )


def split_words(texts: pa.Array) -> Words:
    """Split each text into case-insensitive runs of letters and digits."""
    return split_words_from_code_points(*code_points(texts))


def tokenize(texts: pa.Array) -> Words:
    """Like ``split_words``, but in scripts without spaces, treat each letter and its combining marks as one word."""
    points, offsets = code_points(texts)
    if points.max(initial=0) < _UNSPACED_BLOCKS[0][0]:
        return split_words_from_code_points(points, offsets)
    is_unspaced, is_letter = (table.take(points) for table in _unspaced_characters())
    boundaries = 1 + np.flatnonzero(is_letter[1:] | is_unspaced[:-1] & ~is_unspaced[1:])
    return split_words_from_code_points(
        np.insert(points, boundaries, ord(" ")),
        offsets + np.searchsorted(boundaries, offsets),
    )


@cache
def _unspaced_characters() -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by code point: characters of scripts without spaces, and their alphanumeric subset."""
    is_unspaced = np.zeros(sys.maxunicode + 1, bool)
    for first, last in _UNSPACED_BLOCKS:
        is_unspaced[first : last + 1] = True
    return is_unspaced, is_unspaced & np.strings.isalnum(all_characters())
