import random
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from trowel.llm import cluster, decontamination, queries
from trowel.llm.alignment import (
    BenchmarkItem,
    LeakRules,
    longest_common_run_length,
    longest_common_subsequence_length,
)
from trowel.llm.characters import tokenize, split_words
from trowel.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from trowel.llm.latent import (
    COLUMNS,
    InvertedIndex,
    Passages,
    cosine_search,
    fit_latent_space,
    compute_randomized_svd,
)

BENCHMARK_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)
# Synthetic benchmark items of 16 to 74 words.
BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", 16 + 2 * item_id)) for item_id in range(30)
]
EDGE_CASE_ITEMS = [(90, None), (91, ""), (92, "ko mu"), BENCHMARK_ITEMS[0]]


def surround_with_filler(seed: object, words: list[str], n_filler: int = 60) -> str:
    return " ".join(
        [
            prose(f"before {seed}", n_filler + len(str(seed)) * 5),
            *words,
            prose(f"after {seed}", n_filler),
        ]
    )


def paraphrase(words: list[str]) -> list[str]:
    """Replace every third word, leaving the last quarter unchanged."""
    return [
        f"other{i}" if i % 3 == 0 and i < 0.75 * len(words) - 1 else word
        for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], set[tuple]]:
    """Return document rows with injected leaks, and the expected ``(doc_id, item_id, kind)`` of each leak."""
    rows = [(doc_id, prose(doc_id, 150)) for doc_id in range(200)] + EDGE_CASE_ROWS
    leaks = set()
    for item_id, text in BENCHMARK_ITEMS:
        words = text.split()
        cases = {1000: ("copy", text.upper().split()), 2000: (None, words[3:9])}
        cases[3000] = (None, random.Random(item_id).sample(words, len(words))[:12])
        if len(words) >= 30:
            cases |= {
                4000: ("paraphrase", paraphrase(words)),
                5000: ("excerpt", words[: max(len(words) // 2, 16)]),
            }
            cases[6000] = (
                None,
                paraphrase(words)[: int(0.7 * len(words))] + ["something", "else"] * 30,
            )
        for base_id, (kind, injected_words) in cases.items():
            rows.append(
                (
                    base_id + item_id,
                    surround_with_filler(f"{base_id}{'.' * item_id}", injected_words),
                )
            )
            leaks |= {(base_id + item_id, item_id, kind)} if kind else set()
    rows += [
        (7000, surround_with_filler("long", BENCHMARK_ITEMS[3][1].split(), 150_000)),
        (None, BENCHMARK_ITEMS[4][1]),
        (0, BENCHMARK_ITEMS[5][1]),
        rows[-1],
    ]
    return rows, leaks | {(7000, 3, "copy"), (None, 4, "copy"), (0, 5, "copy")}


@pytest.mark.parametrize(
    "shard_bytes", [200_000, 700], ids=["one shard", "more than a worker holds"]
)
def test_finds_copies_paraphrases_and_excerpts_without_false_positives(
    spark, planted, shard_bytes
):
    rows, expected = planted
    docs = with_invalid_utf8(table(spark, rows), 9999)
    benchmark = table(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    leaks = find_leaks(docs, benchmark, shard_bytes=shard_bytes)
    assert sorted_rows(leaks.select("doc_id", "item_id", "kind")) == sorted_rows(
        expected
    )


def test_large_benchmark_requires_only_three_corpus_scans(spark, monkeypatch):
    def spy_map_batches(df, *args):
        scans.append(df.columns)
        return map_batches(df, *args)

    scans, map_batches = [], cluster.map_batches
    for module in (cluster, decontamination):
        monkeypatch.setattr(module, "map_batches", spy_map_batches)
    docs = table(
        spark,
        [
            (item_id, surround_with_filler(item_id, text.split()))
            for item_id, text in BENCHMARK_ITEMS
        ]
        + [(-1, prose(1, 900))],
    )
    text_expr = "array_join(transform(sequence(1, 40), word -> hex(xxhash64(id, word) & 1048575)), ' ') AS text"
    filler_items_20mb = spark.range(100, 85_000).selectExpr("id AS item_id", text_expr)
    leaks = find_leaks(
        docs,
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA).unionByName(
            filler_items_20mb, allowMissingColumns=True
        ),
    )
    assert sorted_rows(leaks.select("doc_id", "item_id")) == sorted_rows(
        (item_id, item_id) for item_id, _ in BENCHMARK_ITEMS
    )
    assert sum("text" in columns for columns in scans) == 3


def test_search_has_high_recall_against_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(seed, 60) for seed in range(150)]
    rules = LeakRules()
    for _, text in BENCHMARK_ITEMS * 10:
        replacement_rate = rng.choice([0.1, 0.3, 0.4, 0.5, 0.7])
        paraphrased = [
            prose(rng.random(), 1) if rng.random() < replacement_rate else word
            for word in text.split()
        ]
        texts.append(
            " ".join(
                [
                    prose(rng.random(), rng.randrange(1, 13)),
                    *paraphrased,
                    prose(rng.random(), 9),
                ]
            )
        )
    docs = table(spark, list(enumerate(texts)))
    space = fit_latent_space(docs, rules.rank)
    token_hashes = [tokenize(pa.array([text])).hashes for text in texts]
    items = {
        item_id: BenchmarkItem.of(*tokenize(pa.array([text]))[:2])
        for item_id, text in BENCHMARK_ITEMS
    }
    comparisons = (
        (doc_id, item_id, rules.judge(items[item_id], hashes, space))
        for doc_id, hashes in enumerate(token_hashes)
        for item_id in items
    )
    expected = {
        (doc_id, item_id, evidence["kind"])
        for doc_id, item_id, evidence in comparisons
        if evidence
    }
    actual = set(
        sorted_rows(
            find_leaks(docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)).select(
                "doc_id", "item_id", "kind"
            )
        )
    )
    assert (
        len(expected) > 150
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_detects_short_and_cjk_items_but_ignores_incidental_overlap(spark):
    question = "which planet of our solar system has the most moons of all saturn"
    chinese = "太阳系中哪一颗行星拥有最多的卫星"
    items = [
        (1, "name three noble gases"),
        (2, chinese),
        (3, question),
        (4, "yo"),
        (5, "what is the capital of peru"),
    ]
    rows = [
        (1, "Name three noble gases!"),
        (2, surround_with_filler(2, ["name", "three", "noble", "gases"])),
        (3, f"今天的问题是{chinese}请回答"),
        (
            4,
            surround_with_filler(
                4,
                "what planet in our solar system owns the most moons of all saturn".split(),
            ),
        ),
        (5, "Yo."),
        (6, surround_with_filler(6, "what is the capital of spain".split())),
        (7, "太阳是一颗恒星而月亮是地球的卫星"),
    ]
    leaks = find_leaks(
        table(spark, rows + [(-n, prose(n)) for n in range(1, 50)]),
        table(spark, items, BENCHMARK_SCHEMA),
    )
    expected = [
        (1, 1, "copy"),
        (2, 1, "copy"),
        (3, 2, "copy"),
        (4, 3, "paraphrase"),
        (5, 4, "copy"),
    ]
    assert sorted_rows(leaks.select("doc_id", "item_id", "kind")) == expected


def test_long_items_are_scored_in_full_and_ties_break_by_smallest_id(spark):
    words = prose("essay", 1500).split()
    items = [(size, " ".join(words[:size])) for size in (600, 700, 1500)] + [
        (7, " ".join(words[:600]))
    ]
    rows = [
        (1, surround_with_filler(1, paraphrase(words[560:720])[:100])),
        (2, " ".join(words[:700])),
    ]
    flags = flag_contaminated(table(spark, rows), table(spark, items, BENCHMARK_SCHEMA))
    assert sorted_rows(flags.select("doc_id", "n_items", "item_id", "kind")) == [
        (1, 0, None, None),
        (2, 4, 7, "copy"),
    ]


def test_stop_word_item_does_not_inflate_candidates_for_other_items(spark):
    texts = [prose(seed, 600) for seed in range(200)]
    stop_word_text = "ka ki ko mu ne ta shi ra yo n " * 3
    docs = table(spark, list(enumerate(texts)))
    items = Passages(
        split_words(pa.array([stop_word_text, *dict(BENCHMARK_ITEMS).values()]))
    )
    space = fit_latent_space(docs, rank=48)
    corpus = Passages(split_words(pa.array(texts)))
    candidates = cosine_search(
        space, items, InvertedIndex.of(space, items), corpus, min_cosine=0.25
    )
    assert sum(
        (items.text[pairs.query] > 0).sum() for pairs in candidates
    ) < 0.002 * len(corpus) * len(items)


def test_frequent_leaks_are_not_treated_as_stop_words(spark):
    contaminated_texts = [
        surround_with_filler("copied", BENCHMARK_ITEMS[4][1].split(), 12),
        surround_with_filler("reworded", paraphrase(BENCHMARK_ITEMS[9][1].split()), 2),
    ]
    rows = [
        (n // 2, prose(n) if n % 3 else contaminated_texts[n % 2]) for n in range(150)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(table(spark, rows))
    cleaned = drop_contaminated(
        docs, with_conflicting_columns(table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    )
    expected = [row[:2] for i, row in enumerate(rows) if i % 3 or i >= 150]
    assert cleaned.columns == docs.columns
    assert sorted_rows(cleaned.select("doc_id", "text")) == sorted_rows(expected)


def test_paraphrased_question_is_flagged_only_with_its_answer(spark):
    question = "Which gas do green plants take from the air in order to build sugar when the sun shines on their leaves"
    paraphrased = "What gas do plants absorb from the air to make sugar when the sun falls on their leaves?"
    docs = table(
        spark,
        [
            (1, f"{paraphrased} Carbon dioxide."),
            (2, f"{paraphrased} Ask a teacher."),
            (2, None),
        ],
    )
    flags = flag_contaminated(
        docs,
        table(spark, [(None, question, "carbon dioxide")], BENCHMARK_SCHEMA),
        answer="answer",
    )
    expected = [(1, True, "paraphrase"), (2, False, None), (2, False, None)]
    assert sorted_rows(flags.select("doc_id", "contaminated", "kind")) == expected


@pytest.mark.parametrize("answer", [None, "answer"])
def test_uniform_paraphrase_is_flagged_unless_provided_answer_is_altered(spark, answer):
    items = [
        (item_id, text, [None, ""][item_id % 2])
        for item_id, text in BENCHMARK_ITEMS[9:]
    ]
    items.append((99, prose("question", 40), "red green blue cyan pink grey"))
    rows = []
    for item_id, text, item_answer in items:
        words = f"{text} {item_answer or ''}".split()
        rows.append(
            (
                item_id,
                surround_with_filler(
                    item_id,
                    [
                        f"other{i}" if i % 3 == 0 else word
                        for i, word in enumerate(words)
                    ],
                ),
            )
        )
    docs = table(spark, rows + [(-seed, prose(seed, 150)) for seed in range(1, 200)])
    leaks = find_leaks(docs, table(spark, items, BENCHMARK_SCHEMA), answer)
    expected = [
        (item_id, item_id, "paraphrase")
        for item_id, _, item_answer in items
        if not (answer and item_answer)
    ]
    assert sorted_rows(leaks.select("doc_id", "item_id", "kind")) == sorted_rows(
        expected
    )


def test_finds_excerpts_at_any_offset_of_long_item(spark):
    words = prose("book", 8000).split()
    rows = [
        (start, surround_with_filler(start, words[start : start + 30]))
        for start in range(0, 7971, 797)
    ] + [(-1, prose(1, 900))]
    leaks = find_leaks(
        table(spark, rows),
        table(spark, [(1, " ".join(words)), (2, "la " * 5000)], BENCHMARK_SCHEMA),
    )
    assert sorted(row.doc_id for row in leaks.collect()) == list(range(0, 7971, 797))


def test_empty_corpus_or_benchmark_yields_no_leaks(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    for items in ([], EDGE_CASE_ITEMS[:2]):
        flags = flag_contaminated(
            table(spark, EDGE_CASE_ROWS), table(spark, items, BENCHMARK_SCHEMA)
        )
        assert [row.contaminated for row in flags.collect()] == [False] * len(
            EDGE_CASE_ROWS
        )


def test_randomized_svd_approximates_exact_svd(spark):
    topics = [
        prose(f"topic {i}", 40, lang).split() for i in range(5) for lang in ("ka", "or")
    ]
    texts = [
        " ".join(random.Random(seed).choices(topics[seed % 10], k=70)) + prose(seed, 20)
        for seed in range(80)
    ]
    space = compute_randomized_svd(
        table(spark, list(enumerate(texts))), rank=10, power_iterations=2
    )
    terms = Passages(split_words(pa.array(texts))).terms()
    matrix = np.zeros((len(terms), space.column.max() + 1))
    np.add.at(
        matrix, (np.arange(len(terms))[:, None], space.column[terms]), space.idf[terms]
    )
    matrix = matrix[:, :COLUMNS] / space.norms(terms)[:, None]

    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-10:].sum()
    assert (
        0.98 * optimal_energy
        < ((matrix @ space.basis) ** 2).sum()
        < 1.001 * optimal_energy
    )


@given(
    st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 4), max_size=90)
)
def test_alignment_lengths_match_reference_implementations(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    assert (
        longest_common_subsequence_length(left, right)
        == longest_common_subsequence_length(left, right, block_words=7)
        == row[-1]
    )
    assert (
        longest_common_run_length(left, right)
        == SequenceMatcher(None, left, right, autojunk=False).find_longest_match().size
    )


def test_query_flags_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        hashes = split_words(pa.array([text])).hashes.tolist()
        return set(zip(*(hashes[offset:] for offset in range(13))))

    docs, benchmark = (
        queries.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in benchmark))
    expected = {
        doc.doc_id: bool(extract_ngrams(doc.text) & benchmark_ngrams) for doc in docs
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.decontamination(spark, sample_dir).collect()
    } == expected
