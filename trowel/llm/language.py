"""Identify a text's language as the one whose character model gives it the lowest cross-entropy per symbol.

The best model may still fit poorly, or only narrowly beat the others. Both sources of uncertainty are calibrated on a
10% holdout of the labelled texts, scored by models trained without it. Calibration estimates the gap between
in-language and out-of-language texts under each model, and the softmax temperature that best predicts the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, lit

from trowel.llm.arrays import SLICE_BYTES, as_list_array, slice_by_bytes
from trowel.llm.cluster import Columns, map_batches, per_text, stored
from trowel.llm.kneser_ney import SYMBOL_BITS, character_ngrams, cross_entropies
from trowel.llm.sharded_models import (
    MAX_CACHE_BYTES,
    NGRAMS_PER_SHARD,
    ShardedModel,
    fit_models,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Maximum bytes of text a worker scores per pass over the model shards.
SCORE_BATCH_BYTES = 32 << 20

_TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 15.0)
_SHORT_TEXT_SYMBOLS = 100
_MAX_BUFFERED_NGRAMS = 1_000_000
_IS_CALIBRATION_ROW = "pmod(xxhash64(text), 10) = 0"
# Floor on the cross-entropy standard deviation, in bits, in case a small calibration set has very little variance.
_MIN_SPREAD = 0.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated language classifier. Each language has a model, a cutoff (the cross-entropy at which a text is
    equally likely to be in-language or not) and a slope (the log odds added per bit below the cutoff).
    """

    languages: list[str]
    models: list[ShardedModel]
    cutoffs: np.ndarray
    slopes: np.ndarray
    temperature: float

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, with its probability and the cross-entropy under its model."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "bits": [None] * len(texts),
            }
        entropies, lengths = cross_entropies(self.models, texts)
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        has_letters = lengths > 0
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * lengths[:, None] / self.temperature
        ).sum(axis=1)
        in_lang_prob = np.exp(
            -np.logaddexp(0, self.slopes[best] * (min_entropy - self.cutoffs[best]))
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letters, best, len(self.languages))
            ),
            "score": posterior * in_lang_prob * has_letters,
            "bits": pa.array(min_entropy, mask=~has_letters),
        }


def fit_languages(
    docs: DataFrame, shard_grams: int = NGRAMS_PER_SHARD
) -> LanguageIdentifier:
    """Fit a model for each ``lang`` on the full text of all its documents. Rows with a null text or label are ignored.

    All n-grams are counted without pruning and stored in shards of about ``shard_grams``; shard size does not affect
    results. Shards are written to the shared directory, so the identifier is valid for the application's lifetime.
    """
    labelled = docs.selectExpr(
        "STRING(lang) AS lang", "text", f"{_IS_CALIBRATION_ROW} AS is_calibrating"
    ).dropna()
    counts = stored(
        map_batches(
            labelled,
            _count_ngrams,
            "lang string, is_calibrating boolean, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), expr("sum(IF(is_calibrating, 0, n)) AS n_draft"))
    )
    languages, models, calibration_models = fit_models(counts, shard_grams)
    return LanguageIdentifier(
        languages,
        models,
        *_calibrate(labelled.filter("is_calibrating"), languages, calibration_models),
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` for each document.

    Predictions use only ``text``, without truncation. A row is rejected if its score is below ``min_score``, meaning it
    fits no language well or fits several equally. Rejected rows still get a prediction, and ties go to the first
    language by name. Texts that are null or have no letters get "und" with score 0, as do all texts if no language was
    fitted. Null or duplicate IDs pass through, other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", _language_prediction(docs.sparkSession, identifier).alias("verdict")
    ).select(
        "doc_id",
        "verdict.lang_pred",
        "verdict.score",
        col("verdict.bits").alias("cross_entropy"),
        (col("verdict.score") < min_score).alias("rejected"),
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``identify_languages`` would reject, preserving all columns."""
    return docs.filter(
        _language_prediction(docs.sparkSession, identifier)["score"] >= min_score
    )


def _language_prediction(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    broadcast_identifier = spark.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, bits double"
    batch_bytes = _text_batch_size(identifier.models)
    return per_text(
        spark,
        lambda texts: broadcast_identifier.value.identify(texts),
        schema,
        at_once=batch_bytes,
    )


def _text_batch_size(models: list[ShardedModel]) -> int:
    """Return the batch size in bytes. Uncached shards are reloaded per batch, so larger models get larger batches."""
    return min(
        max(sum(model.size for model in models) - MAX_CACHE_BYTES, SLICE_BYTES),
        SCORE_BATCH_BYTES,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within the task, flushing whenever the buffer exceeds its limit."""
    buffer: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush() -> Iterator[Columns]:
        while buffer:
            (lang, is_calibrating), partial_counts = buffer.popitem()
            ngrams, inverse = np.unique(
                np.concatenate([ngrams for ngrams, _ in partial_counts]),
                return_inverse=True,
            )
            yield {
                "lang": pa.repeat(lang, len(ngrams)),
                "is_calibrating": np.full(len(ngrams), is_calibrating),
                "gram": ngrams.view(np.int64),
                "n": np.bincount(
                    inverse, np.concatenate([n for _, n in partial_counts])
                ).astype(np.int64),
            }

    buffer_size = 0
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        keys = list(zip(rows["lang"].to_pylist(), rows["is_calibrating"].to_pylist()))
        for key in set(keys):
            ngrams, _ = character_ngrams(
                rows["text"].filter([row_key == key for row_key in keys])
            )
            buffer.setdefault(key, []).append(np.unique(ngrams, return_counts=True))
            buffer_size += len(buffer[key][-1][0])
        if buffer_size > _MAX_BUFFERED_NGRAMS:
            yield from flush()
            buffer_size = 0
    yield from flush()


def _calibrate(
    holdout: DataFrame, languages: list[str], models: list[ShardedModel]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit cutoffs, slopes and temperature, modelling in- and out-of-language entropies as equal-variance Gaussians."""
    spark = holdout.sparkSession
    broadcast_models = spark.sparkContext.broadcast(models)

    def score_batch(texts: pa.Array) -> Columns:
        entropies, lengths = cross_entropies(broadcast_models.value, texts)
        return {"entropies": as_list_array(entropies), "length": lengths}

    label_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    scores_col = per_text(
        spark,
        score_batch,
        "entropies array<double>, length long",
        at_once=_text_batch_size(models),
    )
    scored = stored(
        holdout.select(label_index.alias("truth"), scores_col.alias("measured")).select(
            "truth", "measured.*"
        )
    )
    scored = scored.filter("length > 0 AND truth >= 0")

    in_lang_mean, stddev, out_lang_mean = np.full((3, len(languages)), np.nan)
    entropy_stats = (
        scored.selectExpr("truth", "posexplode(entropies) AS (model, bits)")
        .selectExpr(
            "model",
            "IF(truth = model, bits, NULL) AS own",
            "IF(truth = model, NULL, bits) AS other",
        )
        .groupBy("model")
        .agg(avg("own"), F.stddev("own"), avg("other"))
    )
    for model_index, *moments in entropy_stats.collect():
        in_lang_mean[model_index], stddev[model_index], out_lang_mean[model_index] = (
            np.array(moments, float)
        )
    # Impute missing means: the highest across languages for in-language text, and a uniform model's for other text.
    in_lang_mean = np.nan_to_num(
        in_lang_mean, nan=np.nanmax(in_lang_mean, initial=SYMBOL_BITS / 4)
    )
    stddev = np.fmax(stddev, _MIN_SPREAD)
    gap = np.maximum(
        np.nan_to_num(out_lang_mean, nan=SYMBOL_BITS) - in_lang_mean, 6 * stddev
    )

    # Tune the temperature on short texts, since long ones are ambiguous only if they mix languages. The probability
    # floor allows for label noise.
    short_texts = scored.filter(f"length <= {_SHORT_TEXT_SYMBOLS}")
    posterior = "1 / aggregate(entropies, 0D, (odds, bits) -> odds + pow(2, (entropies[truth] - bits) * length / {}))"
    losses = short_texts.selectExpr(
        *(
            f"sum(-ln(1e-3 + {posterior.format(temperature)}))"
            for temperature in _TEMPERATURES
        )
    ).first()
    return (
        in_lang_mean + gap / 2,
        gap / stddev**2,
        _TEMPERATURES[int(np.argmin([loss or 0 for loss in losses]))],
    )
