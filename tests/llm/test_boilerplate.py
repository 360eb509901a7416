import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PYTHON_PLAN_NODES,
    sorted_rows,
    run_reference_query,
    table,
    with_conflicting_columns,
)
from tests.results import get_query_plan, stored_plans
from trowel.llm import queries
from trowel.llm.boilerplate import (
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from trowel.llm.cluster import stored


def brute_force(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()] |= {site} - {None}
    cleaned = []
    for doc_id, text, lang, site in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                lang,
                site,
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return sorted_rows(cleaned)


def test_matches_brute_force_with_skewed_sites_and_edge_cases(spark):
    rng = random.Random(1)

    def generate_text(n_lines: int) -> str:
        return "\n".join(
            rng.choice(["", " ", "\t"]) + f"line {int(rng.paretovariate(0.4))}"
            for _ in range(n_lines)
        )

    sites = ["hot"] * 5 + [None, *"abcdefg"]
    rows = [
        (doc_id, generate_text(8), "ka", rng.choice(sites)) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, "line 1\r\n\nown", None, None),
        (5, "line 1", "ka", "a"),
        (300, generate_text(50_000), "ka", "a"),
        rows[0],
    ]
    assert sorted_rows(remove_boilerplate(table(spark, rows))) == brute_force(rows, 5)


def test_counts_distinct_sites_and_optionally_preserves_mirrors(spark):
    rows = [
        (doc_id, f"own {doc_id}\nfooter\nmotto", None, "one") for doc_id in range(20)
    ]
    rows += [
        (20, "footer\nnews", None, "two"),
        (21, "footer\n \nfooter", None, "three"),
        (22, "motto", None, "two"),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'stale' AS n_removed"
    )
    cleaned = remove_boilerplate(docs, min_sites=3, spare_mirrors=True)
    rows_by_id = {row.doc_id: row for row in cleaned.collect()}
    assert [rows_by_id[doc_id].text for doc_id in (0, 20, 21)] == [
        "own 0\nmotto",
        "news",
        rows[21][1],
    ]
    assert [rows_by_id[doc_id].n_removed for doc_id in (0, 20, 21)] == [1, 1, 0]
    assert cleaned.columns == [*docs.columns, "n_lines"]
    assert (rows_by_id[0].row, rows_by_id[0].lines, rows_by_id[0]["a.map"]) == (
        "mine",
        "mine",
        {"k": 1},
    )


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = spark.sql(
        "SELECT explode(concat(sequence(380L, 420L), array(5L, 3000L))) AS line"
    )
    occurrences = site_counts.selectExpr(
        "line", "explode(sequence(1, line)) AS document"
    )
    lines = stored(occurrences.selectExpr("*", "xxhash64(line, document) AS site"))
    sketches = build_site_sketches(lines, sketch_bits=7)
    assert not sketches.filter(
        "(hll_sketch_estimate(sketch) >= 400) != (line >= 400)"
    ).isEmpty()
    rows_by_line = {
        row.line: row
        for row in find_boilerplate_lines(lines, sketches, 400, sketch_bits=7).collect()
    }
    assert set(rows_by_line) == {*range(400, 421), 3000}
    assert (
        rows_by_line[400].sites,
        rows_by_line[400].is_exact,
        rows_by_line[3000].is_exact,
    ) == (400, True, False)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [])).collect() == []


def test_rejects_min_sites_below_two(spark):
    with pytest.raises(ValueError, match="two sites"):
        remove_boilerplate(table(spark, []), min_sites=1)


def test_query_matches_reference_sql_without_python_plan_nodes(spark, sample_dir):
    with stored_plans(spark) as checkpoint_plans:
        cleaned = queries.line_dedup(spark, sample_dir)
    plans = "".join([*checkpoint_plans, get_query_plan(cleaned)])
    assert sorted_rows(cleaned) == run_reference_query(
        "text_without_boilerplate", sample_dir, "documents"
    )
    assert "hll_sketch_agg" in plans and not [
        node for node in PYTHON_PLAN_NODES if node in plans
    ]
