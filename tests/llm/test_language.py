import random
from collections import Counter
from dataclasses import replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from trowel.llm import queries, sharded_models
from trowel.llm.kneser_ney import (
    ORDER,
    SYMBOLS,
    NgramLevel,
    character_ngrams,
    cross_entropies,
    estimate_discount,
    build_discounted_level,
    suffix_mask,
)
from trowel.llm.language import drop_unidentified, fit_languages, identify_languages
from trowel.llm.sharded_models import ShardReader, fit_models

TRAINED_LANGUAGES = ["ka", "le", "or"]
TRAINING_ROWS = [
    (seed, prose(seed, 60, lang), lang)
    for lang in TRAINED_LANGUAGES
    for seed in range(60)
]


class CharacterModel:
    """In-memory Kneser-Ney reference model that predicts a symbol from the preceding ``ORDER - 1`` symbols."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the model on counts of distinct highest-order n-grams. Lower orders use continuation counts."""
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self.levels: list[NgramLevel] = []
        for lower_order in reversed(range(ORDER)):
            discount = estimate_discount(
                np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            )
            self.levels.insert(0, build_discounted_level(ngrams, counts, discount))
            ngrams, counts = np.unique(
                ngrams & suffix_mask(lower_order), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol, interpolating from a uniform base distribution."""
        result = np.full(len(ngrams), 1 / SYMBOLS)
        for order, level in enumerate(self.levels, 1):
            result = level.interpolate(ngrams & suffix_mask(order), result)
        return result


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_languages(
        with_conflicting_columns(table(spark, TRAINING_ROWS + EDGE_CASE_ROWS))
    )


def fit_model(*texts: str) -> CharacterModel:
    return CharacterModel(
        *np.unique(character_ngrams(pa.array(texts))[0], return_counts=True)
    )


def test_cross_entropies_match_recursive_kneser_ney():
    def extract_ngrams(text: str) -> list[str]:
        padded = f"{' ' * (ORDER - 1)}{text} "
        return [padded[start : start + ORDER] for start in range(len(text) + 1)]

    training_texts = ["the cat sat on the mat", "a rat ate that hat at ten"]
    counts = {
        ORDER: Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / SYMBOLS
        level = counts[len(ngram)]
        backoff_prob = compute_probability(ngram[1:])
        count_freqs = Counter(level.values())
        discount = (
            count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            if count_freqs[1] and count_freqs[2]
            else 0.75
        )
        successor_counts = [n for other, n in level.items() if other[:-1] == ngram[:-1]]
        return (
            (
                max(level[ngram] - discount, 0)
                + discount * len(successor_counts) * backoff_prob
            )
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    actual, lengths = cross_entropies(
        [fit_model(*training_texts)], pa.array(["A", None, "  That 7 CAT, sat... zoo!"])
    )
    expected = [
        np.mean(
            [-np.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]
        )
        for text in ("a", "that cat sat zoo")
    ]
    assert actual[[0, 2], 0] == pytest.approx(expected, rel=1e-6)
    assert lengths.tolist() == [2, 0, 17]


@pytest.mark.parametrize("context", ["shi", "zzk", "zzz"])
def test_probabilities_sum_to_one_for_any_context(context):
    prefix = sum(
        ord(letter) << 16 * offset for offset, letter in enumerate(reversed(context), 1)
    )
    ngrams = np.arange(SYMBOLS, dtype=np.uint64) | np.uint64(prefix)
    assert fit_model(prose(1, 500)).probabilities(ngrams).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, identifier):
    cases = [
        (n_words, lang)
        for n_words in (5, 20, 300, 250_000)
        for lang in TRAINED_LANGUAGES
    ]
    rows = [
        (doc_id, prose(f"new {doc_id}", *case).upper(), "wrong")
        for doc_id, case in enumerate(cases)
    ]
    predictions = (
        identify_languages(table(spark, rows), identifier).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_unknown_languages_and_noise_are_rejected_but_still_get_a_prediction(
    spark, identifier
):
    noise = "".join(random.Random(1).choices(ascii_lowercase + " ", k=300))
    rows = [
        (1, prose(1, 50, "ру")),
        (2, noise),
        (3, "We were walking slowly up the hill."),
        (4, prose("kept")),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[-1], *EDGE_CASE_ROWS[:4]])
    )
    predictions = identify_languages(docs.filter("doc_id < 4"), identifier).collect()
    assert all(
        row.rejected and row.score < 0.5 and row.lang_pred in TRAINED_LANGUAGES
        for row in predictions
    )
    assert sorted_rows(drop_unidentified(docs, identifier)) == sorted_rows(
        docs.filter("doc_id = 4")
    )


def test_text_without_letters_is_undetermined(spark, identifier):
    docs = with_invalid_utf8(table(spark, [*EDGE_CASE_ROWS, (9007, "́ ² 🏠")]), 9999)
    predictions = identify_languages(docs, identifier).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        tuple(row) for row in predictions if row.lang_pred not in TRAINED_LANGUAGES
    ]
    assert sorted(undetermined) == [
        (doc_id, "und", 0, None, True) for doc_id in (9001, 9002, 9003, 9004, 9007)
    ]


def test_tie_is_rejected_and_predicts_first_language_alphabetically(spark):
    docs = table(spark, [(1, prose(1), lang) for lang in "cab"])
    prediction = identify_languages(docs, fit_languages(docs)).first()
    assert (prediction.lang_pred, round(prediction.score, 2), prediction.rejected) == (
        "a",
        0.33,
        True,
    )


def test_dominant_language_retains_all_ngrams_with_many_rare_labels(spark):
    # A synthetic language of random letters, in which most n-grams are rare.
    texts = [
        "".join(random.Random(seed).choices(ascii_lowercase + " ", k=1000))
        for seed in range(41)
    ]
    rows = [(doc_id, text, "large") for doc_id, text in enumerate(texts)]
    rare_label_rows = [(-i, "жук", f"stray {i}") for i in range(1, 100)]
    predictions = identify_languages(
        table(spark, rows), fit_languages(table(spark, rows[1:] + rare_label_rows))
    )
    expected, _ = cross_entropies([fit_model(*texts[1:])], pa.array(texts))
    assert [
        row.cross_entropy for row in predictions.orderBy("doc_id").collect()
    ] == pytest.approx(expected[:, 0], rel=1e-12)


@pytest.mark.parametrize("shard_grams", [7, 100_000])
def test_sharded_models_and_drafts_match_in_memory_models(spark, shard_grams):
    def count_ngrams(texts: list[str]) -> Counter:
        return Counter(
            character_ngrams(pa.array([*texts, ""]))[0].view(np.int64).tolist()
        )

    # Hangul sets the highest bit of the hash. Each language's draft counts exclude only its first text.
    texts = {
        "a": [prose(1), prose(2), "한국어 문장 " + prose(3, lang="ру")],
        "b": [prose(4, lang="le")],
    }
    draft_counts = {
        lang: count_ngrams(lang_texts[1:]) for lang, lang_texts in texts.items()
    }
    rows = [
        (lang, ngram, n, draft_counts[lang][ngram])
        for lang, lang_texts in texts.items()
        for ngram, n in count_ngrams(lang_texts).items()
    ]
    schema = pa.schema(
        {
            "lang": pa.string(),
            "gram": pa.int64(),
            "n": pa.int64(),
            "n_draft": pa.int64(),
        }
    )
    languages, models, drafts = fit_models(table(spark, rows, schema), shard_grams)
    ngrams, _ = character_ngrams(
        pa.array([*texts["a"], *texts["b"], prose(5), prose(6, lang="or")])
    )
    assert languages == ["a", "b"]
    for model, training_texts in zip(
        models + drafts,
        [texts["a"], texts["b"], texts["a"][1:], texts["b"]],
        strict=True,
    ):
        for variant in (model, replace(model, reader=ShardReader(held_bytes=0))):
            assert np.array_equal(
                variant.probabilities(ngrams),
                fit_model(*training_texts).probabilities(ngrams),
            )


def test_shards_have_bounded_size_and_cover_all_ngrams(spark):
    sharded_identifier = fit_languages(table(spark, TRAINING_ROWS), shard_grams=120)
    for lang, model in zip(TRAINED_LANGUAGES, sharded_identifier.models, strict=True):
        reference_model = fit_model(
            *(text for _, text, label in TRAINING_ROWS if label == lang)
        )
        shard_sizes = [shard.n_grams for shard in model.levels[-1]]
        assert max(shard_sizes) <= 200 and sum(shard_sizes) == len(
            reference_model.levels[-1].grams
        )
    assert (
        sharded_identifier.identify(
            pa.array([prose("new", 40, lang) for lang in TRAINED_LANGUAGES])
        )["lang_pred"].to_pylist()
        == TRAINED_LANGUAGES
    )


def test_fits_over_a_thousand_labels(spark):
    rare_label_rows = [(-i, "жук", f"stray {i}") for i in range(1, 1000)]
    fitted_identifier = fit_languages(table(spark, TRAINING_ROWS + rare_label_rows))
    assert len(fitted_identifier.languages) == 1002
    assert (
        fitted_identifier.identify(
            pa.array([prose("new", 40, lang) for lang in TRAINED_LANGUAGES])
        )["lang_pred"].to_pylist()
        == TRAINED_LANGUAGES
    )


def test_uncached_model_is_read_once_for_large_batch(identifier, monkeypatch):
    reads, read_range = [], sharded_models.read_range
    monkeypatch.setattr(
        sharded_models,
        "read_range",
        lambda uri, *args: reads.append(uri) or read_range(uri, *args),
    )
    uncached_models = [
        replace(model, reader=ShardReader(held_bytes=0)) for model in identifier.models
    ]
    texts = [prose(lang, 50_000, lang) for lang in TRAINED_LANGUAGES]
    batch_entropies, _ = cross_entropies(uncached_models, pa.array(texts * 8))
    assert len(reads) == len(set(reads)) == len(TRAINED_LANGUAGES) * ORDER
    assert np.allclose(
        batch_entropies,
        np.tile(cross_entropies(uncached_models, pa.array(texts))[0], (8, 1)),
    )


def test_handles_empty_input_and_empty_training_set(spark, identifier):
    assert identify_languages(table(spark, []), identifier).collect() == []
    predictions = identify_languages(
        table(spark, TRAINING_ROWS[:1]), fit_languages(table(spark, []))
    )
    assert sorted_rows(predictions) == [(0, "und", 0, None, True)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = (
        queries.language_id(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 0.2 < len(predictions) / docs.count() < 0.3
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in predictions])
        > 0.98
    )
