"""Score document quality with gradient-boosted trees trained on text statistics.

The features measure text composition and repetition. None depends on a language or a word list, so a single model
can score a multilingual corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from trowel.llm.arrays import mix64, offsets_to_run_ids, run_offsets
from trowel.llm.boosting import BoostingParams, Forest, fit_forest
from trowel.llm.characters import (
    all_characters,
    code_points,
    folded_characters,
    hash_spans,
    split_words_from_code_points,
)
from trowel.llm.cluster import Columns, map_batches, per_text, stored

MAX_TRAINING_ROWS = 200_000
MIN_SCORE = 0.3

_CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "exclamation",
)
_REPEAT_NGRAM_SIZES = (1, 2, 3, 5)
STATISTICS = (
    "characters",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "words",
    "word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "punctuation_per_word",
    *(
        f"{name}_{n}"
        for n in _REPEAT_NGRAM_SIZES
        for name in ("repeated_share", "commonest_share")
    ),
    "lines",
    "words_per_line",
    "repeated_line_share",
    "commonest_line_share",
    "finished_line_share",
)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``STATISTICS`` of its full ``text``. Null text is treated as empty."""
    stats_col = per_text(
        docs.sparkSession,
        text_statistics,
        ", ".join(f"{name} float" for name in STATISTICS),
    )
    return docs.select("doc_id", stats_col.alias("measured")).select(
        "doc_id", "measured.*"
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict the binary ``label_col`` of ``labels`` from ``statistics``, joined on ``doc_id``.

    Up to ``max_training_rows`` labeled documents are sampled by id hash. Null labels and ids are ignored, multiple
    labels for a document are averaged, and ``statistics`` rows are deduplicated. With no labeled documents, the model
    always predicts 0.5.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("target"))
        .dropna()
    )
    examples = stored(
        statistics.select("doc_id", *STATISTICS).distinct().join(targets, "doc_id")
    )
    # Downsample first so the single task that merges the top-k does not receive k rows from every partition.
    fraction = 1.1 * max_training_rows / max(examples.count(), 1)
    hashed = examples.withColumn(
        "draw", expr("pmod(xxhash64(doc_id), 1L << 53) / (1L << 53)")
    )
    sample = (
        hashed.filter(f"draw < {fraction}")
        .orderBy("draw", *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    return fit_forest(_to_feature_matrix(sample), sample["target"].to_numpy(), params)


def score_quality(
    statistics: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for each row of ``statistics``.

    ``predicted`` is 1 if ``score >= min_score``, else 0. Every row, including those for empty texts, is scored from
    its statistics alone. Null or duplicate ids are preserved, extra columns are ignored, and empty input returns an
    empty DataFrame.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "score": forest.probabilities(_to_feature_matrix(batch)),
            }

    features = statistics.select(col("doc_id").cast("long"), *STATISTICS)
    scored = map_batches(features, score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def text_statistics(texts: pa.Array) -> Columns:
    """Compute the ``STATISTICS`` for each text. Ratios over an empty set are 0."""
    n_texts, (codepoints, offsets) = len(texts), code_points(texts)
    char_classes = _character_classes().take(codepoints)
    class_counts = np.bincount(
        offsets_to_run_ids(offsets) * len(_CHARACTER_CLASSES) + char_classes,
        minlength=n_texts * len(_CHARACTER_CLASSES),
    )
    class_counts = dict(zip(_CHARACTER_CLASSES, class_counts.reshape(n_texts, -1).T))
    class_counts["line_break"] -= 1
    stats = {"characters": np.diff(offsets) - 1}
    stats |= {
        f"{name}_share": _safe_ratio(class_counts[name], stats["characters"])
        for name in _CHARACTER_CLASSES
    }

    words = split_words_from_code_points(codepoints, offsets)
    word_text_ids = offsets_to_run_ids(words.offsets)
    n_words = np.diff(words.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(word_text_ids, values, n_texts), n_words)

    stats |= {"words": n_words, "word_length": average_over_words(words.lengths)}
    stats |= {
        "word_length_spread": np.sqrt(
            average_over_words(
                (words.lengths - stats["word_length"][word_text_ids]) ** 2
            )
        ),
        "short_word_share": average_over_words(words.lengths <= 3),
        "long_word_share": average_over_words(words.lengths >= 15),
        "punctuation_per_word": _safe_ratio(class_counts["punctuation"], n_words),
    }
    ngram_hashes = words.hashes
    for n in range(1, max(_REPEAT_NGRAM_SIZES) + 1):
        if n in _REPEAT_NGRAM_SIZES:
            ngram_text_ids = word_text_ids[: len(ngram_hashes)]
            is_within_text = ngram_text_ids == word_text_ids[n - 1 :]
            ratios = _repetition_ratios(
                ngram_hashes[is_within_text], ngram_text_ids[is_within_text], n_texts
            )
            stats[f"repeated_share_{n}"], stats[f"commonest_share_{n}"] = ratios
        ngram_hashes = mix64(ngram_hashes[:-1]) + words.hashes[n:]

    line_ends = np.flatnonzero(char_classes == _CHARACTER_CLASSES.index("line_break"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    is_nonempty = line_ends > line_starts
    line_text_ids = np.searchsorted(offsets, line_starts[is_nonempty], side="right") - 1
    n_lines = np.bincount(line_text_ids, minlength=n_texts)
    last_char_idx = line_ends[is_nonempty] - 1
    ends_with_punct = char_classes[
        last_char_idx - (codepoints[last_char_idx] == ord("\r"))
    ] >= _CHARACTER_CLASSES.index("punctuation")
    duplicate_ratio, most_common_ratio = _repetition_ratios(
        hash_spans(codepoints, line_starts)[is_nonempty], line_text_ids, n_texts
    )
    stats |= {
        "lines": n_lines,
        "words_per_line": _safe_ratio(n_words, n_lines),
        "repeated_line_share": duplicate_ratio,
        "commonest_line_share": most_common_ratio,
        "finished_line_share": _safe_ratio(
            np.bincount(line_text_ids, ends_with_punct, n_texts), n_lines
        ),
    }
    return {name: stats[name].astype(np.float32) for name in STATISTICS}


@cache
def _character_classes() -> np.ndarray:
    characters = all_characters()
    class_selectors = {
        "letter": folded_characters() != 0,
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "line_break": [ord("\n")],
        "punctuation": list(map(ord, ".,;:'\"()。，、।؛،")),
        "exclamation": list(map(ord, "!?！？؟")),
    }
    lookup_table = np.zeros(len(characters), np.uint8)
    for name, selector in class_selectors.items():
        lookup_table[selector] = _CHARACTER_CLASSES.index(name)
    return lookup_table


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and that duplicate the most common one."""
    text_bits = n_texts.bit_length()
    offsets = run_offsets(
        np.sort(text_ids.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits)
    )
    run_text_ids = text_ids[offsets[:-1]]
    n_duplicates = np.diff(offsets) - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    n_items = np.bincount(text_ids, minlength=n_texts)
    np.maximum.at(max_duplicates, run_text_ids, n_duplicates)
    return _safe_ratio(
        np.bincount(run_text_ids, n_duplicates, n_texts), n_items
    ), _safe_ratio(max_duplicates, n_items)


def _to_feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])
