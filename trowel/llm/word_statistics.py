"""Exact, vectorized word, symbol and repetition counts for a batch of texts. Words are split on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3


def word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``WORD_STATISTICS`` for each text. All counts are 0 for a null text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts occurrences of ``SYMBOLS``. ``n_lines``
    counts non-blank lines, split on line feeds, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by an n-gram of ``WINDOW_WORDS`` words that appears at least twice in the
    text, including its first occurrence.
    """
    texts = texts.fill_null("")

    def count_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(np.int64)

    words, word_text_ids = _pieces(pc.ascii_split_whitespace(texts))
    lines, line_text_ids = _pieces(pc.split_pattern(texts, "\n"))
    first_occurrences = np.unique(
        _factorize_pairs(line_text_ids, _factorize(lines)), return_index=True
    )[1]
    return {
        "n_words": count_per_text(word_text_ids),
        "word_chars": count_per_text(word_text_ids, pc.utf8_length(words).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts.cast(pa.binary()), f"[{SYMBOLS}]")
        .to_numpy()
        .astype(np.int64),
        "n_lines": count_per_text(line_text_ids),
        "n_dup_lines": count_per_text(np.delete(line_text_ids, first_occurrences)),
        "n_repeat_words": count_per_text(
            word_text_ids[_is_in_repeated_window(word_text_ids, _factorize(words))]
        ),
    }


def _pieces(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten split texts and return the non-blank segments with the index of each segment's source text."""
    segments = split_texts.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(segments)).to_numpy() > 0
    return (
        segments.filter(is_non_blank),
        split_texts.value_parent_indices().to_numpy()[is_non_blank],
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values``, assigning one integer code to each distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left.astype(np.int64) << 32 | right))


def _is_in_repeated_window(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        text_ids[WINDOW_WORDS - 1 :] == text_ids[: 1 - WINDOW_WORDS]
    )
    ngram_ids = text_ids[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(WINDOW_WORDS)
    ] = True
    return is_covered
