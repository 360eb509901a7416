import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    run_reference_query,
    table,
    with_conflicting_columns,
)
from tests.results import get_query_plan, stored_plans
from trowel.llm import queries
from trowel.llm.divergence import (
    TermProfiles,
    distinctive_terms,
    source_distances,
    build_term_profiles,
)


def shares(counts: Counter, vocabulary: set[str]) -> dict[str, int]:
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def make_ranked_rows(lang: str, source: str, scores: dict[str, int]) -> list[tuple]:
    ranked_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (lang, source, item, scores[item], rank)
        for rank, item in enumerate(ranked_items, 1)
    ]


def brute_force(
    rows: list[tuple], min_documents: int, top_k: int, times: int = 1
) -> tuple[list[tuple], list[tuple]]:
    """Compute source distances and distinctive terms over the full vocabulary, scaling term counts by ``times``."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(
            {term: times * n for term, n in Counter(terms).items()}
        )
        doc_freqs[lang or ""].update(set(terms))
    distances, top_terms = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = {term for term, n in doc_freqs[lang].items() if n >= min_documents}
        q = shares(sum(counts_by_source.values(), Counter()), vocabulary)
        p = {
            source: shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, freqs in p.items():
            divergences = {
                other: sum(
                    (freqs[t] - p[other][t]) ** 2 // (freqs[t] + p[other][t])
                    for t in freqs
                )
                for other in p
            }
            distances += make_ranked_rows(
                lang,
                source,
                {
                    other: value
                    for other, value in divergences.items()
                    if other != source
                },
            )
            scores = {
                t: (freqs[t] - q[t]) ** 2 // (freqs[t] + q[t])
                for t in freqs
                if counts_by_source[source][t] and freqs[t] > q[t]
            }
            top_terms += make_ranked_rows(lang, source, scores)[:top_k]
    return sorted_rows(distances), sorted_rows(top_terms)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with skewed, empty and identical sources, a language with no vocabulary, and many tied terms."""
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "é", "z", "￮", "🏠", *"abc"]
    rows = [
        (n, prose(n, 40, lang), lang, rng.choice(sources))
        for n in range(150)
        for lang in ("ka", "le")
    ]
    tied_text = "Éa éa ￮ 🏠 İ K ZZ z_z " + " ".join(
        f"t{letter}" for letter in "abcdefghijkl"
    )
    rows += [
        (1, tied_text, "ka", source)
        for source in ("twin 1", "twin 2")
        for _ in range(3)
    ]
    rows += [
        (2, "12 !", "ka", "silent"),
        (3, "rare", "xx", "a"),
        (4, None, "xx", "b"),
        (5, "alone", "yy", "a"),
    ]
    return [*rows, (6, prose("long", 100_000), "ka", "hot"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def corpus(spark):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows())).selectExpr(
        "*", "'mine' AS term", "'mine' AS profile"
    )
    return build_term_profiles(docs, min_documents=3)


@pytest.mark.parametrize("sources_per_block", [64, 3])
def test_source_distances_match_brute_force_for_any_block_size(
    corpus, sources_per_block
):
    assert (
        sorted_rows(source_distances(corpus, sources_per_block))
        == brute_force(make_edge_case_rows(), 3, 10)[0]
    )


@pytest.mark.parametrize("top", [1, 10, 5000])
def test_distinctive_terms_match_brute_force(corpus, top):
    assert (
        sorted_rows(distinctive_terms(corpus, top))
        == brute_force(make_edge_case_rows(), 3, top)[1]
    )


def test_results_are_exact_for_counts_in_the_trillions(corpus):
    def scale_columns(df, *columns):
        return df.withColumns({column: df[column] * 10**11 for column in columns})

    scaled_profiles = TermProfiles(
        scale_columns(corpus.profiles, "total", "lang_total"),
        scale_columns(corpus.counts, "n", "lang_n"),
    )
    actual = sorted_rows(source_distances(scaled_profiles)), sorted_rows(
        distinctive_terms(scaled_profiles)
    )
    assert actual == brute_force(make_edge_case_rows(), 3, 10, times=10**11)


def test_empty_input_returns_no_rows(spark):
    profiles = build_term_profiles(table(spark, []))
    assert (
        source_distances(profiles).collect()
        == distinctive_terms(profiles).collect()
        == []
    )


def test_query_matches_reference_sql_without_cross_join(spark, sample_dir):
    with stored_plans(spark) as checkpoint_plans:
        actual = queries.source_divergence(spark, sample_dir)
    plans = "".join([*checkpoint_plans, get_query_plan(actual)])
    assert sorted_rows(actual) == run_reference_query(
        "source_divergences", sample_dir, "documents"
    )
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert not [
        node for node in ("CartesianProduct", "NestedLoopJoin") if node in plans
    ]
