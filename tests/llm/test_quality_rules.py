import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    run_reference_query,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from trowel.llm import queries
from trowel.llm.quality_rules import (
    BetaPrior,
    Rule,
    apply_rules,
    check_documents,
    drop_rule_failures,
    host_rates,
)
from trowel.llm.word_statistics import WORD_STATISTICS, word_statistics


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tagged(seed: object) -> str:
    """Generate symbol-heavy text that is long enough to pass the fatal rules."""
    return prose(seed).replace(" ", " #")


def make_host_rows() -> list[tuple]:
    """Generate rows for 20 normal hosts, a spam farm (3 URL variants), a noisy tiny host and a host with duplicates."""
    texts = [
        ((prose if n % 10 else tagged)((host, n)), f"h{host}.example")
        for host in range(20)
        for n in range(20)
    ]
    spam_urls = [
        "farm.example",
        "https://WWW.Farm.example:8080/a?b",
        "ftp://guest@farm.example/",
    ]
    texts += [(tagged(n) if n % 10 else prose(n), spam_urls[n % 3]) for n in range(300)]
    texts += [
        (tagged("once"), "tiny.example"),
        (tagged("twice"), "tiny.example"),
        (prose("fine"), "tiny.example"),
    ]
    texts += [
        (tagged("copied") if n >= 10 else prose(("own", n)), "mirror.example")
        for n in range(100)
    ]
    return [
        (doc_id, text, "ka", host)
        for doc_id, (text, host) in enumerate([*texts, (tagged("nowhere"), None)])
    ]


@given(
    st.lists(
        st.none() | st.text("ab \n\t\r\x0b\x0c\x1c\x85\xa0#<é🏠", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_word_statistics_match_reference_counts(texts):
    actual = word_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name] for name in WORD_STATISTICS))) == [
        counted(text) for text in texts
    ]


def test_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 20_000)
    rates = rng.binomial(sizes, rng.beta(3, 17, len(sizes))) / sizes
    assert BetaPrior.from_moments(
        rates.mean(), rates.var(), np.mean(1 / sizes)
    ) == pytest.approx((0.15, 20), rel=0.1)


@pytest.mark.parametrize(
    "moments", [(0.0, 0.0, 0.1), (0.3, None, 0.1), (0.5, 0.25, 1.0), (0.5, 0.001, 0.1)]
)
def test_prior_has_max_strength_without_evidence_of_between_host_variance(moments):
    assert BetaPrior.from_moments(*moments) == pytest.approx((moments[0], 1000))


def test_blocks_only_hosts_with_sufficient_evidence(spark):
    rates = (
        host_rates(check_documents(table(spark, make_host_rows())))
        .filter("rule = 'symbols'")
        .collect()
    )
    by_host = {row.host: row for row in rates}
    assert [row.host for row in rates if row.is_habitual] == ["farm.example"]
    assert by_host["tiny.example"].shrunk_rate < 0.5 < by_host["tiny.example"].raw_rate
    assert (by_host["mirror.example"].n_docs, by_host["mirror.example"].n_texts) == (
        100,
        11,
    )
    assert by_host["farm.example"].shrunk_rate == pytest.approx(0.9, abs=0.02)


def test_drops_all_documents_from_blocked_host_and_preserves_passing_rows(spark):
    rows = [
        *make_host_rows(),
        *EDGE_CASE_ROWS,
        (None, prose("no id"), None, None),
        (0, prose(1), "ka", "farm.example"),
    ]
    docs = with_conflicting_columns(table(spark, [*rows, rows[1]])).selectExpr(
        "*", "'mine' AS host", "'mine' AS key"
    )
    filtered = drop_rule_failures(docs)
    expected = [
        row
        for row in [*rows, rows[1]]
        if "farm" not in str(row[3]).lower() and counted(row[1])[0] >= 50
    ]
    assert filtered.columns == docs.columns
    assert sorted_rows(filtered.select(*DOCUMENTS_SCHEMA.names)) == sorted_rows(
        expected
    )


def test_uniformly_high_failure_rate_blocks_no_hosts(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(n, 80 if rng.random() < 0.1 else 5), None, f"host {n % 4}")
        for n in range(400)
    ]
    actual = apply_rules(table(spark, rows)).collect()
    assert any(row.kept for row in actual) and all(
        row.kept == (row.n_words == 80) for row in actual
    )


def test_edge_case_rows_and_fatal_rule_boundaries(spark):
    unique_words = [f"word{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["la"] * 50,
        unique_words + ["la"] * 51,
    ]
    rows = [
        *((n, " ".join(words)) for n, words in enumerate(boundary_cases)),
        (4, prose("long", 200_000)),
        *EDGE_CASE_ROWS,
    ]
    actual = apply_rules(
        with_conflicting_columns(with_invalid_utf8(table(spark, rows), 9999))
    )
    assert sorted_rows(
        actual.filter("NOT doc_id <=> 9999").select("doc_id", *WORD_STATISTICS)
    ) == sorted_rows((row[0], *counted(row[1])) for row in rows)
    assert sorted(row.doc_id for row in actual.filter("kept").collect()) == [1, 2, 4]


def test_applies_custom_rules_and_handles_empty_input(spark):
    custom_rules = [
        Rule("it's wordy", "word_chars / nullif(n_words, 0) > 3", is_fatal=True)
    ]
    actual = apply_rules(
        table(spark, [(1, "a b"), (2, "lengthy"), (3, None)]), rules=custom_rules
    )
    assert sorted_rows(actual.select("doc_id", "failed_rules", "kept")) == [
        (1, [], True),
        (2, ["it's wordy"], False),
        (3, [], True),
    ]
    assert apply_rules(table(spark, [])).collect() == []


@pytest.mark.parametrize("data", ["sample", "hosted"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, data):
    host_docs = pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_SCHEMA.names, row))
            for row in make_host_rows() + EDGE_CASE_ROWS[:4]
        ],
        DOCUMENTS_SCHEMA,
    )
    pq.write_table(host_docs, tmp_path / "documents.parquet")
    data_dir = sample_dir if data == "sample" else str(tmp_path)
    assert sorted_rows(queries.quality_rules(spark, data_dir)) == run_reference_query(
        "rule_verdicts", data_dir, "documents"
    )
