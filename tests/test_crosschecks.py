"""Validate each job against its catalog entry and independent DuckDB reference query, on sample and messy data."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from operator import itemgetter
from pathlib import Path

import pytest

from tests.results import (
    assert_same_rows,
    get_query_plan,
    collect_records,
    run_reference_query,
    stored_plans,
)
from trowel import crosschecks, jobs

CATALOG_PATH = Path(__file__).parent.parent / "docs" / "datasets.md"
RESULT_TYPES = {"string", "bigint", "double", "boolean", "date", "timestamp_ntz"}

# Disable auto-broadcast so the messy tables use shuffle joins, as large tables would.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Job options that some reference queries assume.
REFERENCE_QUERY_OPTIONS = {
    "journey_worklist": {"search": "vé"},
    "quality_scorecard": {"first_day": date(2026, 8, 8), "last_day": date(2026, 8, 21)},
    "scorecard_refresh": {
        "run_times": [
            datetime(2026, 9, 17, 12, minute, tzinfo=UTC) for minute in (0, 20)
        ]
    },
    "sorted_list_pages": {
        "orders": ["visits", "tasks:customer_name", "masons:pct_qa_pass:desc"]
    },
    "sql_scoped_scorecard": {"country": "Uganda", "month": date(2026, 8, 1)},
}


def find_unscalable_operators(plan: str) -> list[str]:
    return [
        op for op in ("CartesianProduct", "NestedLoopJoin", "EvalPython") if op in plan
    ]


@pytest.fixture(scope="module")
def steps() -> list[str]:
    """Query plans of the intermediate DataFrames checkpointed or written during ``runs``."""
    return []


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, messy_dir, steps):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_case(name: str, data: str):
        session, data_dir = (
            (spark, sample_dir) if data == "sample" else (large_data_session, messy_dir)
        )
        df = getattr(jobs, name)(
            session, data_dir, **REFERENCE_QUERY_OPTIONS.get(name, {})
        )
        return (
            df,
            collect_records(df),
            (
                run_reference_query(name, data_dir)
                if name in crosschecks.names()
                else None
            ),
        )

    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    selected = (
        item.callspec.params
        for item in request.session.items
        if {"runs", "name"} <= set(item.fixturenames)
    )
    cases = dict.fromkeys((case["name"], case["data"]) for case in selected)
    with stored_plans(spark) as plans, ThreadPoolExecutor(5) as pool:
        futures = {case: pool.submit(run_case, *case) for case in cases}
    steps.extend(plans)
    return futures


def get_documented_names(name: str, heading: str) -> list[str]:
    """Return the names listed under ``heading`` in a job's catalog entry."""
    entry = re.search(
        rf"^### {name}\n.*?^- {heading}: (.*?)\n(?!  )",
        CATALOG_PATH.read_text(encoding="utf-8"),
        re.M | re.S,
    )
    return entry.group(1).replace(",", " ").split()


@pytest.mark.parametrize("data", ["sample", "messy"])
@pytest.mark.parametrize("name", sorted(set(jobs.__all__) & crosschecks.names()))
def test_job_matches_reference_query(runs, name, data):
    _, actual, expected = runs[name, data].result()
    assert expected, "an empty result would prove nothing"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["messy"])
@pytest.mark.parametrize("name", jobs.__all__)
class TestEveryJob:
    def test_schema_and_unique_key_match_catalog(self, runs, name, data):
        df, rows, _ = runs[name, data].result()
        assert df.columns == get_documented_names(name, "Columns")
        assert {data_type for _, data_type in df.dtypes} <= RESULT_TYPES
        assert len(
            set(map(itemgetter(*get_documented_names(name, "Key")), rows))
        ) == len(rows)

    def test_plan_has_no_unscalable_operators(self, runs, name, data):
        assert not find_unscalable_operators(
            get_query_plan(runs[name, data].result()[0])
        )


def test_intermediate_plans_have_no_unscalable_operators(runs, steps):
    assert not [plan for plan in steps if find_unscalable_operators(plan)]


@pytest.mark.parametrize(
    ("name", "column", "outcomes"),
    [
        ("journey_stage", "stage_code", 16),
        ("journey_cleanup", "cleanup_reason", 9),
        ("capacity_constraints", "constraint_type", 5),
        ("capacity_diagnosis", "side", 4),
        ("focus_ranking", "weakest_4w", 4),
        ("milestone_audit", "finding", 6),
        ("gate_crossing_date", "source", 4),
        ("product_classes", "product", 7),
    ],
)
def test_messy_data_covers_all_outcomes(messy_dir, name, column, outcomes):
    assert (
        len({row[column] for row in run_reference_query(name, messy_dir)}) == outcomes
    )
