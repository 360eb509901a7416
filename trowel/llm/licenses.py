"""Detect license statements in documents using a paragraph classifier and template matching.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph a license family or "unknown".
The unknown class is calibrated on phrasings and other licenses held out from a preliminary model. A prediction is
confirmed only if its probability is high enough and the paragraph contains all the keywords and most of the bigrams
of one of that family's notices. Negated clauses and references to former licenses are ignored.

Inference uses only DataFrame operations: the sparse dot product is a broadcast join of n-grams with their weights.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from zlib import crc32

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_sort,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    split,
    transform,
    xxhash64,
)

from trowel.functions.expressions import typed_literal, literal
from trowel.llm.cluster import Columns, document_key, literal_table, stored
from trowel.llm.license_notices import (
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    PROPRIETARY,
    NOTICES,
    OTHER_LICENSE_NAMES,
    STATEMENT_TEMPLATES,
    VERSIONS,
)

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.6
MIN_PROBABILITY = 0.5
BACKGROUND_PARAGRAPHS = 1500

# A line that starts in lower case, after any comment marker, continues a wrapped paragraph.
PARAGRAPH_BREAK = r"\n(?![ \t#*/]*\p{Ll})"
# Matches from a negation cue to the end of its clause.
NEGATION_PATTERN = (
    r"(?:n['’]t|(?<![a-z])(?:not|cannot|never|neither|no longer|unlike|instead of|rather than|formerly|previously)) "
    r".*?(?=[,;:!?)]|\.(?:\s|$)| and | but |\n|$)"
)

_KEYWORD_PATTERN = re.compile(r"\[(.*)\]")
_HAS_KEYWORDS = "forall(each.marks, mark -> array_contains(grams, mark))"
_EXAMPLES_PER_CLASS = 240
_UNKNOWN_BIAS_GRID = [step / 4 for step in range(-8, 25)]


@dataclass(frozen=True)
class LicenseClassifier:
    """Per-class intercepts and weights, the latter keyed by n-gram hash. The first of ``classes`` is "unknown"."""

    notices: Mapping[str, Sequence[str]]
    intercepts: list[float]
    weights: dict[int, list[float]]

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.notices]


def fit_license_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    background_size: int = BACKGROUND_PARAGRAPHS,
) -> LicenseClassifier:
    """Train a classifier on augmented ``notices``, using other licenses and ``docs`` as "unknown" examples.

    Up to ``background_size`` corpus paragraphs of any length are sampled by hash as negatives, excluding those that
    resemble a notice. The vocabulary comes from the notices and built-in templates, so the model size does not
    depend on the corpus, which may be empty.
    """
    spark = docs.sparkSession
    other_licenses = [
        template.format(f"[{name}]")
        for name in OTHER_LICENSE_NAMES
        for template in STATEMENT_TEMPLATES
    ]
    class_texts = [[*HARD_NEGATIVES, *other_licenses], *notices.values()]
    seed_rows = [
        {"paragraph": text}
        for texts in (NOTICE_PREFIXES, VERSIONS, *class_texts)
        for text in texts
    ]
    seed_ngrams = _with_ngrams(literal_table(spark, seed_rows, "paragraph string"))
    vocabulary = sorted(
        {ngram for row in seed_ngrams.select("grams").collect() for ngram in row.grams}
    )

    schema = "label int, paragraph string, is_held_out boolean"
    augmented = literal_table(
        spark, _generate_examples(class_texts, list(notices)), schema
    )
    negatives = _sample_background(
        docs, notices, vocabulary, background_size
    ).withColumn("label", lit(0))
    columns = ["label", "CAST(grams AS array<string>) AS grams", "is_held_out"]
    examples = (
        _with_ngrams(augmented)
        .selectExpr(*columns)
        .unionByName(negatives.selectExpr(*columns))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "grams", "features", binary=True
    )
    examples = vectorizer.transform(stored(examples).coalesce(1))
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-5, standardization=False, maxIter=60, tol=1e-4
    )

    model = estimator.fit(examples)
    intercepts = model.interceptVector.toArray().tolist()
    intercepts[0] += _tune_unknown_bias(
        estimator.fit(examples.filter("NOT is_held_out")),
        examples.filter("is_held_out"),
    )
    return LicenseClassifier(
        notices,
        intercepts,
        dict(zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())),
    )


def classify_license_paragraphs(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return paragraphs classified as licenses: ``doc_id``, zero-based ``position``, ``family``, ``probability``, the
    family's closest ``notice``, ``similarity`` (the fraction of that notice's bigrams matched) and ``confirmed``.
    """
    matches = _find_license_matches(docs, classifier, min_similarity)
    return matches.select("document.doc_id", *matches.columns[1:])


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``license``, the matching paragraph's ``position``, ``probability`` and
    ``similarity``, all confirmed ``families``, and the number of unconfirmed predictions (``n_unconfirmed``).

    License grants take precedence over proprietary notices. Confirmed paragraphs are then ranked by similarity, with
    ties going to the earliest. If none is confirmed (e.g. null or empty text, or an unrecognized family), the license
    is "unknown" and the match columns are null. Every paragraph is scanned. Duplicate rows and null or duplicate ids
    are preserved, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    match_struct = "struct(family, position, probability, similarity)"
    sort_key = f"struct(family = {literal(PROPRIETARY)}, -similarity, position)"
    summary = (
        _find_license_matches(docs, classifier, min_similarity)
        .groupBy("document")
        .agg(
            expr(
                f"min_by({match_struct}, {sort_key}) FILTER (WHERE confirmed) AS best"
            ),
            expr(
                "array_sort(collect_set(family) FILTER (WHERE confirmed)) AS families"
            ),
            expr("count_if(NOT confirmed) AS n_unconfirmed"),
        )
    )
    return (
        docs.select(document_key().alias("document"))
        .join(stored(summary), "document", "left")
        .selectExpr(
            "document.doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS license",
            "best.position",
            "best.probability",
            "best.similarity",
            "coalesce(families, array()) AS families",
            "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
        )
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    exploded = posexplode(split("text", PARAGRAPH_BREAK))
    return docs.select(
        document_key().alias("document"), exploded.alias("position", "paragraph")
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add ``pairs`` (bigram hashes) and ``grams`` (distinct unigram and bigram hashes) for each ``paragraph``."""
    normalized = replace(lower("paragraph"), lit("licenc"), lit("licens"))
    words = array_remove(
        split(regexp_replace(normalized, NEGATION_PATTERN, " "), r"[^\p{L}\p{N}]+"), ""
    )
    left_words, right_words = (
        f"slice(words, {start}, greatest(size(words) - 1, 0))" for start in (1, 2)
    )
    return (
        paragraphs.withColumn("words", transform(words, lambda word: xxhash64(word)))
        .withColumn(
            "pairs",
            expr(
                f"zip_with({left_words}, {right_words}, (first, second) -> xxhash64(first, second))"
            ),
        )
        .selectExpr(*paragraphs.columns, "pairs", "array_union(words, pairs) AS grams")
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``notice`` with its ``family``, bigrams (``pairs``) and keyword n-grams (``marks``)."""
    rows = [
        {
            "family": family,
            "notice": _KEYWORD_PATTERN.sub(r"\1", notice),
            "paragraph": "".join(_KEYWORD_PATTERN.findall(notice)),
        }
        for family in notices
        for notice in notices[family]
    ]
    keyword_ngrams = _with_ngrams(
        literal_table(spark, rows, "family string, notice string, paragraph string")
    )
    notice_ngrams = _with_ngrams(
        keyword_ngrams.selectExpr("family", "grams AS marks", "notice AS paragraph")
    )
    return notice_ngrams.selectExpr(
        "family", "paragraph AS notice", "marks", "array_distinct(pairs) AS pairs"
    )


def _generate_examples(
    class_texts: Sequence[Sequence[str]], families: Sequence[str]
) -> list[Columns]:
    """Generate training examples for each class by adding versions, dropping words and adding non-license text.

    About 20% of the phrasings are held out, consistently across classes, as are about 20% of the other licenses.
    """
    rng, examples = random.Random(0), []
    for label, (family, texts) in enumerate(zip([UNKNOWN, *families], class_texts)):
        for text in islice(cycle(texts), max(_EXAMPLES_PER_CLASS, 3 * len(texts))):
            keywords = "".join(_KEYWORD_PATTERN.findall(text))
            split_keys = (
                [_KEYWORD_PATTERN.sub("", text), keywords]
                if keywords and family == UNKNOWN
                else [_KEYWORD_PATTERN.sub("", text)]
            )
            is_held_out = text != texts[0] and any(
                crc32(key.encode()) % 5 == 0 for key in split_keys
            )
            words = _KEYWORD_PATTERN.sub("{}", text).split()
            sampled_words = [
                word
                for word in words
                if len(words) < 12 or "{}" in word or rng.random() > 0.1
            ]
            add_rights_reserved = (
                family not in (UNKNOWN, PROPRIETARY) and rng.random() < 0.25
            )
            parts = [
                rng.choice(NOTICE_PREFIXES),
                "All rights reserved." * add_rights_reserved,
                " ".join(sampled_words).replace(
                    "{}", f"{keywords} {rng.choice(VERSIONS)}"
                ),
                rng.choice(HARD_NEGATIVES) * (rng.random() < 0.15),
            ]
            examples.append(
                {
                    "label": label,
                    "paragraph": " ".join(parts),
                    "is_held_out": is_held_out,
                }
            )
    return examples


def _tune_unknown_bias(model: LogisticRegressionModel, held_out: DataFrame) -> float:
    """Grid-search the log-odds offset for the unknown class that minimizes its log loss on ``held_out``."""
    scored = model.transform(held_out).select(
        "label", vector_to_array("rawPrediction").alias("scores")
    )
    odds = "aggregate(slice(scores, 2, size(scores)), 0D, (total, score) -> total + exp(score - scores[0])) AS odds"
    losses = (
        f"sum(log1p(pow(odds * exp({-bias}), IF(label = 0, 1, -1))))"
        for bias in _UNKNOWN_BIAS_GRID
    )
    return min(
        zip(
            scored.selectExpr("label", odds).selectExpr(*losses).first(),
            _UNKNOWN_BIAS_GRID,
        )
    )[1]


def _sample_background(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]],
    vocabulary: list[int],
    sample_size: int,
) -> DataFrame:
    """Sample up to ``sample_size`` paragraphs as negative examples and return their in-vocabulary ``grams``.

    Paragraphs containing all the keywords and at least a third of the bigrams of any notice are excluded.
    """
    num_buckets = max(docs.count() // max(sample_size, 1), 1)
    paragraphs = _split_paragraphs(
        docs.filter(pmod(xxhash64("doc_id", "text"), lit(num_buckets)) == 0)
    )
    vocab_ngrams = (
        f"array_intersect(grams, {typed_literal(vocabulary, 'array<long>')}) AS grams"
    )
    candidates = stored(
        _with_ngrams(paragraphs).selectExpr("xxhash64(paragraph) AS draw", vocab_ngrams)
    )
    templates = [
        row.asDict()
        for row in _build_templates(docs.sparkSession, notices)
        .select("marks", "pairs")
        .collect()
    ]
    templates_sql = typed_literal(
        templates, "array<struct<marks array<long>, pairs array<long>>>"
    )
    is_similar = f"{_HAS_KEYWORDS} AND 3 * size(array_intersect(each.pairs, grams)) >= size(each.pairs)"
    sample = (
        candidates.distinct()
        .orderBy("draw")
        .limit(sample_size)
        .filter(f"NOT exists({templates_sql}, each -> {is_similar})")
    )
    return sample.selectExpr("grams", "pmod(draw, 5) = 0 AS is_held_out")


def _find_license_matches(
    docs: DataFrame, classifier: LicenseClassifier, min_similarity: float
) -> DataFrame:
    rows = [
        {"gram": ngram, "weights": weights}
        for ngram, weights in classifier.weights.items()
    ]
    weights = broadcast(
        literal_table(docs.sparkSession, rows, "gram long, weights array<double>")
    )
    # Collecting the in-vocabulary n-grams into a set also deduplicates repeated input rows.
    features = (
        _with_ngrams(_split_paragraphs(docs))
        .select("document", "position", explode_outer("grams").alias("gram"))
        .join(weights, "gram", "left_semi")
        .groupBy("document", "position")
        .agg(array_sort(collect_set("gram")).alias("grams"))
    )
    logits = [
        F.sum(col("weights")[class_idx]) + intercept
        for class_idx, intercept in enumerate(classifier.intercepts)
    ]
    predictions = (
        features.withColumn("gram", explode("grams"))
        .join(weights, "gram")
        .groupBy("document", "position", "grams")
        .agg(array(*logits).alias("scores"))
        .withColumn("top", array_max("scores"))
        .withColumn(
            "family", lit(classifier.classes)[expr("array_position(scores, top) - 1")]
        )
    )
    by_family = _build_templates(docs.sparkSession, classifier.notices).groupBy(
        "family"
    )
    templates = by_family.agg(expr("collect_list(struct(*)) AS notices"))
    similarity = f"IF({_HAS_KEYWORDS}, size(array_intersect(each.pairs, grams)) / greatest(size(each.pairs), 1), 0D)"
    score_template = (
        f"each -> ({similarity} AS share, size(each.pairs) AS pairs, each.notice)"
    )
    return (
        predictions.join(broadcast(templates), "family")
        .withColumn("closest", expr(f"array_max(transform(notices, {score_template}))"))
        .selectExpr(
            "document",
            "position",
            "family",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - top)) AS probability",
            "closest.notice",
            "closest.share AS similarity",
            f"closest.share >= {min_similarity} AND probability >= {MIN_PROBABILITY} AS confirmed",
        )
    )
