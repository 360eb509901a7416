"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

A word's top four bits select how its other 60 are split into equal-width slots. A slot stores an id plus one; zero is
an *escape* that refers to the next entry of a separate list, so a rare large id does not widen the adjacent slots.
Ids are encoded in blocks with recorded word and escape offsets, so blocks can be decoded individually or all at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trowel.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 480

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = 60 // SLOTS

_WIDTHS = np.arange(34)
_BITS_PER_ID = np.array([64 / SLOTS[SLOT_BITS >= width].max() for width in _WIDTHS])
_PADDING_WIDTH = 255


class EncodedBlocks(NamedTuple):
    """Encoded ids. Block ``b`` is ``words[word_offsets[b]:word_offsets[b + 1]]`` and the matching ``escapes`` slice."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Greedily pack as many ids as fit into each word. Every word is full, and none crosses a block boundary."""
    values = ids.astype(np.uint64) + 1
    n_blocks = -(-len(ids) // IDS_PER_BLOCK)
    widths = np.zeros((n_blocks, IDS_PER_BLOCK), np.uint8)
    widths.ravel()[: len(ids)] = np.frexp(values)[1]

    is_escaped = widths > _max_inline_widths(widths)[:, None]
    escape_indices = np.flatnonzero(is_escaped)
    values[escape_indices] = widths.ravel()[escape_indices] = 0
    widths.ravel()[len(ids) :] = _PADDING_WIDTH

    selectors = _choose_selectors(widths).ravel()
    starts = _find_word_starts(selectors, len(ids))
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts
        )
    word_offsets = np.searchsorted(starts, np.arange(n_blocks + 1) * IDS_PER_BLOCK)
    return EncodedBlocks(
        words,
        ids[escape_indices],
        word_offsets,
        lengths_to_offsets(is_escaped.sum(axis=1)),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids from the words and escapes of any contiguous range of blocks."""
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        values[starts[word_indices] + slots] = words[
            word_indices
        ] >> shifts & np.uint64((1 << SLOT_BITS[selector]) - 1)
    ids = (values - 1).astype("<u4")
    ids[values == 0] = escapes
    return ids


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and bit offsets as column vectors."""
    slots = np.arange(SLOTS[selector])[:, None]
    return slots, (slots * SLOT_BITS[selector]).astype(np.uint64)


def _max_inline_widths(widths: np.ndarray) -> np.ndarray:
    """Estimate, per block, the bit width above which a 32-bit escape is cheaper than storing an id inline."""
    n_blocks = len(widths)
    bins = widths + np.arange(n_blocks)[:, None] * len(_WIDTHS)
    counts = np.bincount(bins.ravel(), minlength=n_blocks * len(_WIDTHS)).reshape(
        n_blocks, len(_WIDTHS)
    )
    escape_rate = (IDS_PER_BLOCK - counts.cumsum(axis=1)) / IDS_PER_BLOCK
    # Raising the width limit charges the extra bits of the next layout to each word that contains a wider id.
    widening_prob = 1 - (1 - escape_rate[:, :-1]) ** (64 / _BITS_PER_ID[:-1])
    inline_cost = np.pad(
        (widening_prob * np.diff(_BITS_PER_ID)).cumsum(axis=1), ((0, 0), (1, 0))
    )
    return (inline_cost + 32 * escape_rate).argmin(axis=1)


def _choose_selectors(widths: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most ids into a word starting there."""
    padded = np.pad(widths, ((0, 0), (0, SLOTS[0])), constant_values=_PADDING_WIDTH)
    selectors = np.full(widths.shape, len(SLOTS) - 1, np.uint8)
    max_widths = widths.copy()
    for selector in reversed(range(len(SLOTS) - 1)):
        for lookahead in range(SLOTS[selector + 1], SLOTS[selector]):
            np.maximum(
                max_widths,
                padded[:, lookahead : lookahead + IDS_PER_BLOCK],
                out=max_widths,
            )
        fits = max_widths <= int(SLOT_BITS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, n_ids: int) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_start = np.zeros(n_ids, bool)
    positions = np.arange(0, n_ids, IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[(positions % IDS_PER_BLOCK != 0) & (positions < n_ids)]
    return np.flatnonzero(is_start)
