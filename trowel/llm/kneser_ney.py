"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays.

Text is normalised to lower-case letters, with a single boundary symbol (0) after each word. A symbol is a code point
reduced to 16 bits, and an n-gram's hash is its bit-packed symbols, with the last symbol in the lowest bits. The context
can then be extracted with a right shift, and a lower-order suffix with a bitmask.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from trowel.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    run_sums,
)
from trowel.llm.characters import all_characters, code_points, folded_characters

ORDER = 4
SYMBOL_BITS = 16
SYMBOLS = 1 << SYMBOL_BITS


class NgramLevel(NamedTuple):
    """One order of a model: each n-gram's discounted probability and each context's backoff weight."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the interpolated probabilities of ``ngrams``, given those of their lower-order suffixes."""
        backoff_weights = _lookup_sorted(
            self.contexts, self.leftovers, ngrams >> SYMBOL_BITS, otherwise=1
        )
        return lower_order_probs * backoff_weights + _lookup_sorted(
            self.grams, self.shares, ngrams, otherwise=0
        )


class Model(Protocol):
    """An in-memory or file-backed character language model."""

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol, and per-text offsets. Texts without letters have no n-grams."""
    codepoints, text_offsets = code_points(texts)
    symbol_table, is_letter = _symbol_tables()
    symbols = symbol_table.take(codepoints)
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(codepoints), text_offsets[:-1]),
        np.diff(text_offsets),
    )
    symbols = symbols[keep_mask].astype(np.uint64)
    offsets = lengths_to_offsets(run_sums(keep_mask, text_offsets, np.int32))

    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << (lag * SYMBOL_BITS)
    for prefix_length in range(1, ORDER):
        # Left-pad each text with boundary symbols so context does not leak from the previous text.
        positions = offsets[:-1] + prefix_length - 1
        ngrams[positions[positions < offsets[1:]]] &= suffix_mask(prefix_length)
    return ngrams, offsets


def cross_entropies(
    models: Sequence[Model], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a texts-by-models matrix of cross-entropies in bits per symbol, and each text's symbol count.

    N-grams are deduplicated across all texts, so each model is queried once regardless of input size.
    """
    chunks = []
    dictionaries = []
    lengths = np.zeros(len(texts), np.int64)
    for rows in slice_by_bytes(texts):
        ngrams, offsets = character_ngrams(texts[rows])
        encoded, lengths[rows] = pa.array(ngrams).dictionary_encode(), np.diff(offsets)
        chunks.append((rows, encoded.indices.to_numpy(), offsets))
        dictionaries.append(encoded.dictionary)
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    starts = lengths_to_offsets(list(map(len, dictionaries)))
    total_bits = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        neg_log_probs = (
            -np.log2(model.probabilities(merged.dictionary.to_numpy()))
        ).take(merged.indices.to_numpy())
        for (rows, indices, offsets), start in zip(chunks, starts):
            total_bits[rows, model_index] = run_sums(
                neg_log_probs[start:].take(indices), offsets
            )
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


@cache
def _symbol_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and is-letter lookup tables by code point. Digits are word boundaries; combining marks are not."""
    characters = all_characters()
    is_letter = np.strings.isalpha(characters)
    codepoints = np.where(
        np.strings.isalnum(characters) & ~is_letter, 0, folded_characters()
    )
    return (
        np.where(
            codepoints < SYMBOLS, codepoints, 1 + codepoints % (SYMBOLS - 1)
        ).astype(np.uint16),
        is_letter,
    )


def suffix_mask(num_symbols: int) -> np.uint64:
    """Return the bitmask that selects the last ``num_symbols`` symbols of an n-gram hash."""
    return np.uint64((1 << num_symbols * SYMBOL_BITS) - 1)


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate an order's discount from the number of n-grams with count 1 (``n1``) and count 2 (``n2``)."""
    return n1 / (n1 + 2 * n2) if n1 and n2 else 0.75


def build_discounted_level(
    ngrams: np.ndarray, counts: np.ndarray, discount: float
) -> NgramLevel:
    """Build a level from sorted ``ngrams``, which must include every n-gram for each context present."""
    offsets = run_offsets(ngrams >> SYMBOL_BITS)
    totals = run_sums(counts, offsets)
    probs = (counts - discount) / totals[offsets_to_run_ids(offsets)]
    backoff_weights = discount * np.diff(offsets) / totals
    return NgramLevel(
        ngrams,
        probs.astype(np.float32),
        ngrams[offsets[:-1]] >> SYMBOL_BITS,
        backoff_weights.astype(np.float32),
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, otherwise: float
) -> np.ndarray:
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], otherwise)
