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
from trowel.llm import queries
from trowel.llm.boosting import BoostingParams, fit_forest
from trowel.llm.cluster import stored
from trowel.llm.quality import (
    document_statistics,
    fit_quality,
    score_quality,
    text_statistics,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: "\n".join([text[:30]] * 20),
]


def test_splits_match_exhaustive_search():
    rng = np.random.default_rng(2)
    matrix = rng.integers(0, 9, (400, 4)).astype(float)
    labels = (matrix @ [1, -1, 0.5, 0] + rng.normal(0, 2, 400) > 2).astype(float)
    params = BoostingParams(trees=1, depth=3, feature_share=1)
    forest = fit_forest(matrix, labels, params)
    prior_prob = 1 / (1 + np.exp(-forest.prior))

    def leaf_score(mask: np.ndarray) -> float:
        return (labels[mask] - prior_prob).sum() ** 2 / (
            mask.sum() * prior_prob * (1 - prior_prob) + params.ridge
        )

    def split_mask(
        mask: np.ndarray, feature: int, threshold: float
    ) -> list[np.ndarray]:
        return [
            mask & (matrix[:, feature] <= threshold),
            mask & (matrix[:, feature] > threshold),
        ]

    node_masks = [np.ones(400, bool)]
    for node, split in enumerate(zip(forest.features[0], forest.thresholds[0])):
        candidates = [
            split_mask(node_masks[node], feature, threshold)
            for feature in range(4)
            for threshold in range(9)
        ]
        valid_splits = [
            pair
            for pair in candidates
            if min(mask.sum() for mask in pair) >= params.min_leaf_rows
        ]
        node_masks += split_mask(node_masks[node], *split)
        best_score = max(
            sum(map(leaf_score, pair)) for pair in [*valid_splits, [node_masks[node]]]
        )
        assert sum(map(leaf_score, node_masks[-2:])) == pytest.approx(best_score)


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array([None, "Go on!\nGo on!\n\nGo 42", "go on"]))
    assert not any(values[0] for values in actual.values())
    expected = {
        "characters": 20,
        "capital_share": 3 / 20,
        "digit_share": 2 / 20,
        "line_break_share": 3 / 20,
        "words": 6,
        "word_length": 2,
        "repeated_share_1": 3 / 6,
        "commonest_share_1": 2 / 6,
        "repeated_share_2": 2 / 5,
        "repeated_share_3": 1 / 4,
        "repeated_share_5": 0,
        "lines": 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = pa.array([row[1] for row in EDGE_CASE_ROWS] + [prose(1), prose(1)])
    batch_stats = text_statistics(texts)
    for i in range(len(texts)):
        row_stats = text_statistics(texts[i : i + 1])
        assert [values[0] for values in row_stats.values()] == [
            values[i] for values in batch_stats.values()
        ]


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    matrix = np.random.default_rng(0).random((9000, 4)).astype(np.float32)
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 1] > 0.6)).astype(float)
    forest = fit_forest(
        matrix[:3000], labels[:3000], BoostingParams(trees=60, feature_share=0.75)
    )
    scores = forest.probabilities(matrix)
    assert ((scores[3000:] > 0.5) == labels[3000:]).mean() > 0.97

    for row, score in zip(matrix[-20:], scores[-20:]):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([1] * 9, 0.9, 1), ([0, 1] * 9, 0.49, 0.51)],
)
def test_predicts_base_rate_for_constant_features(labels, low, high):
    forest = fit_forest(np.ones((len(labels), 2)), np.array(labels, float))
    assert low <= forest.probabilities(np.array([[5.0, -5.0]]))[0] <= high


def test_detects_corrupted_texts_and_scores_edge_case_rows(spark):
    rows = [
        (n, prose(n, 30 + n) if n % 2 else TEXT_CORRUPTIONS[n % 3](prose(n, 30 + n)))
        for n in range(300)
    ]
    docs = with_invalid_utf8(
        table(spark, [*rows, *EDGE_CASE_ROWS, rows[0], (9998, prose("long", 250_000))]),
        9999,
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (None, 1),
        (201, None),
        (3, 1),
        (77777, 0),
    ]
    statistics = stored(document_statistics(with_conflicting_columns(docs)))
    forests = [
        fit_quality(
            df,
            with_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
            max_training_rows=120,
        )
        for df in (statistics, with_conflicting_columns(statistics).repartition(7))
    ]
    assert np.array_equal(forests[0].leaves, forests[1].leaves)
    actual = score_quality(statistics, forests[0])
    assert sorted_rows(actual.filter("doc_id BETWEEN 200 AND 299").drop("score")) == [
        (n, n % 2) for n in range(200, 300)
    ]
    assert (
        actual.filter("score BETWEEN 0 AND 1 AND predicted = INT(score >= 0.3)").count()
        == docs.count()
    )


def test_fit_and_score_handle_empty_input(spark):
    empty_stats = document_statistics(table(spark, []))
    forest = fit_quality(empty_stats, table(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_stats, forest).collect() == []
    assert sorted_rows(
        score_quality(document_statistics(table(spark, [(1, None)])), forest)
    ) == [(1, 0.5, 1)]


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out_rows = (
        queries.quality_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 0.1 < len(held_out_rows) / labels.count() < 0.3
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.95
