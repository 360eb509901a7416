import csv
import random
from datetime import date
from pathlib import Path

import pytest

from tests.results import collect_by_key, get_query_plan
from tests.tables import make_contract, line, make_target
from trowel import jobs
from trowel.operators.ordering import ValueOrder
from trowel.operators.paging import Paginator
from trowel.sources.editions import VersionedOutput

VALUES_BY_TYPE = {
    "string": ["b", "B", " b", "é", "￮", "🏠", "", "it's"],
    "double": [0.0, -0.0, 0.1 + 0.2, 0.3, -5.0, float("inf")],
    "date": [date(2026, 1, 1), date(1999, 12, 31)],
    "boolean": [True, False],
}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_keyset_pagination_matches_row_numbering_with_ties_and_nulls(
    spark, tmp_path, kind, descending
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, "other"]),
            str(n),
            rng.choice([*VALUES_BY_TYPE[kind], None, None]),
        )
        for n in range(45)
    ]
    spark.createDataFrame(rows, f"team string, id string, value {kind}").coalesce(
        1
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    paginator = Paginator(ValueOrder("value", "id", descending), ["team"], 4)
    by_id = sorted(row[1:] for row in rows if row[0] is None)
    by_value = sorted(
        (row for row in by_id if row[1] is not None),
        key=lambda row: row[1],
        reverse=descending,
    )

    numbered = (
        paginator.with_cursors(paginator.numbered(df))
        .filter("team IS NULL")
        .orderBy("position")
        .collect()
    )
    assert [row.id for row in numbered] == [
        row[0] for row in by_value + [row for row in by_id if row[1] is None]
    ]
    assert {row.after_id for row in numbered[:4]} == {None}
    for cursor in [*numbered[3::4], numbered[-1]]:
        next_page = [row for row in numbered if row.after_id == cursor.id]
        assert next_page == numbered[cursor.position : cursor.position + 4]
        assert [row.id for row in paginator.after(df, cursor).collect()] == [
            row.id for row in next_page
        ]


def test_single_page_avoids_shuffle_and_pushes_down_cursor_filter(tuned, tmp_path):
    session = tuned({"spark.sql.maxMetadataStringLength": "5000"})
    session.range(3000).selectExpr(
        "'a' AS team", "id", "id DIV 7 AS value"
    ).write.parquet(f"{tmp_path}/rows")
    df = session.read.parquet(f"{tmp_path}/rows")
    paginator = Paginator(ValueOrder("value", "id"), ["team"], 50)
    plan = get_query_plan(paginator.after(df, {"team": "a", "id": 700, "value": 100}))
    assert (
        "Exchange" not in plan
        and "TakeOrderedAndProject" in plan
        and "GreaterThan(value,100)" in plan
    )
    assert "100, Partial" in get_query_plan(paginator.page(df, 2))
    for page in (2, 40):
        assert sorted(row.id for row in paginator.page(df, page).collect()) == list(
            range(50 * page - 50, 50 * page)
        )


@pytest.fixture(scope="module")
def stored(spark, messy_dir, tmp_path_factory):
    """Store all four lists in their default sort orders and return the store directory and numbered rows."""
    store_dir = str(tmp_path_factory.mktemp("lists"))
    return (
        store_dir,
        jobs.sorted_list_pages(spark, messy_dir, page_size=3, store_dir=store_dir)
        .orderBy("position")
        .collect(),
    )


@pytest.mark.parametrize(
    ("name", "row_id"),
    [
        ("visits", "inspection_id"),
        ("tasks", "task_id"),
        ("masons", "mason_id"),
        ("journey", "contract_id"),
    ],
)
def test_pages_and_tsv_export_follow_row_numbering(
    spark, messy_dir, stored, name, row_id
):
    store_dir = stored[0]
    numbered = [
        row for row in stored[1] if row.list_name == name and row.country == "Rwanda"
    ]
    first_page = jobs.list_page(
        spark, "", name, "Rwanda", page_size=3, store_dir=store_dir
    ).collect()
    second_page = jobs.list_page(
        spark, messy_dir, name, page_size=3, after=first_page[-1]
    ).collect()
    assert [row[row_id] for row in first_page + second_page] == [
        row.row_id for row in numbered[:6]
    ]
    by_id_df = jobs.list_page(
        spark,
        "",
        name,
        "Rwanda",
        page_size=3,
        after=numbered[3].after_id,
        store_dir=store_dir,
    )
    assert by_id_df.collect() == second_page

    exported = []
    for path in sorted(
        Path(VersionedOutput(spark, f"{store_dir}/lists/{name}").current()).glob(
            "tsv/*.csv"
        )
    ):
        with path.open(encoding="utf-8", newline="") as file:
            exported += [
                row
                for row in csv.DictReader(file, delimiter="\t")
                if row["country"] == "Rwanda"
            ]
    assert [row[row_id] for row in exported] == [row.row_id for row in numbered]
    assert list(exported[0]) == list(first_page[0].asDict())


def test_list_page_filters_masons_by_location_and_handles_null_country(
    spark, make_data
):
    data_dir = make_data(
        unit_targets=[make_target(unit, "2026-09-01") for unit in ("North", "South")],
        timesheets=[
            line("n", "2026-09-02", 1),
            line("s", "2026-09-02", 2, territory="South"),
        ],
        contracts=[
            make_contract(id=name, place=None if name < "c" else "north")
            for name in "abc"
        ],
    )
    for filters, expected_ids in (
        ({"territory": "North"}, ["n"]),
        ({"country": "Rwanda", "branch": "Hills"}, ["s", "n"]),
    ):
        assert [
            row.mason_id
            for row in jobs.list_page(spark, data_dir, "masons", **filters).collect()
        ] == expected_ids
    assert [
        row.contract_id
        for row in jobs.list_page(
            spark, data_dir, sort_by="contract_id", after="a"
        ).collect()
    ] == ["b"]


@pytest.mark.parametrize("job", [jobs.journey_worklist, jobs.journey_card_list])
def test_journey_lists_resume_from_cursor_row(spark, make_data, job):
    data_dir = make_data(contracts=[make_contract(id=name) for name in "abcde"])
    numbered = collect_by_key(job(spark, data_dir, page_size=2), "contract_id")
    assert collect_by_key(
        job(spark, data_dir, page_size=2, after=numbered["b"]), "contract_id"
    ) == {n: numbered[n] for n in "cd"}


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"list_name": "sellers"}, "no list"),
        ({"sort_by": "height"}, "Cannot sort"),
        ({"page_size": 0}, "at least one"),
        ({"after": "gone"}, "not on the list"),
        ({"list_name": "masons", "after": "m6"}, "several countries"),
        ({"branch": "Lake"}, "whole countries"),
    ],
)
def test_invalid_request_raises_descriptive_error(spark, stored, options, message):
    with pytest.raises((ValueError, LookupError), match=message):
        jobs.list_page(spark, "", store_dir=stored[0], **options)
