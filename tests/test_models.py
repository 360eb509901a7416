from datetime import timedelta
from statistics import mean

import pytest

from tests.messy import generate_messy_tables
from tests.results import collect_by_key, run_reference_query, values
from tests.tables import make_contract, day, make_inspection
from trowel import jobs
from trowel.config import SNAPSHOT_DAY


def payment_outcomes(data_dir: str) -> tuple[list, dict]:
    """Return a list of training labels and a dict of holdout labels keyed by contract ID."""
    train_labels, holdout_labels = [], {}
    for row in run_reference_query("contract_master", data_dir):
        if (
            row["product"] in ("Floor", "Plaster", "Paint")
            and row["value"] > 0
            and row["signed"] <= SNAPSHOT_DAY
        ):
            deadline = row["signed"] + timedelta(60)
            paid_on_time = row["collected"] is not None and row["collected"] <= deadline
            if row["signed"] < day("2026-03-01"):
                train_labels.append(paid_on_time)
            elif row["signed"] >= day("2026-05-01"):
                holdout_labels[row["contract_id"]] = (
                    paid_on_time if deadline <= SNAPSHOT_DAY else None
                )
    return train_labels, holdout_labels


def check_outcomes(data_dir: str) -> tuple[list, dict]:
    contract_ids = {
        row["contract_id"] for row in run_reference_query("contract_master", data_dir)
    }
    qa_rows = [
        row
        for row in run_reference_query("first_pass_quality", data_dir)
        if row["contract_id"] in contract_ids
    ]
    train_labels = [
        not row["qa_passed"] for row in qa_rows if row["qa_date"] < day("2026-06-01")
    ]
    return train_labels, {
        row["contract_id"]: not row["qa_passed"]
        for row in qa_rows
        if row["qa_date"] >= day("2026-06-01")
    }


@pytest.mark.parametrize(
    ("name", "outcome", "expected"),
    [
        ("collection_propensity", "outcome", payment_outcomes),
        ("rework_risk", "failed", check_outcomes),
    ],
)
def test_model_beats_constant_baseline_on_holdout_set(
    spark, sample_dir, name, outcome, expected
):
    train_labels, holdout_labels = expected(sample_dir)
    predictions = collect_by_key(getattr(jobs, name)(spark, sample_dir), "contract_id")
    assert {key: row[outcome] for key, row in predictions.items()} == holdout_labels
    assert all(0 < row.probability < 1 for row in predictions.values())

    labelled = [row for row in predictions.values() if row[outcome] is not None]
    base_rate = mean(train_labels)
    model_error = mean((row.probability - row[outcome]) ** 2 for row in labelled)
    baseline_error = mean((base_rate - row[outcome]) ** 2 for row in labelled)
    assert model_error < baseline_error
    assert tuple(spark.table(f"{name}_error").first()) == pytest.approx(
        (len(labelled), model_error, baseline_error)
    )


def test_post_signing_data_does_not_leak_into_payment_probability(
    spark, messy_dir, make_data
):
    tables = generate_messy_tables(seed=7)
    signed_dates = {
        row["id"]: row["customer_signed_date_c"] for row in tables["contracts"]
    }
    recent_ids = {
        key for key, date in signed_dates.items() if date and date >= day("2026-03-01")
    }
    contract_id_by_plan = {
        row["id"]: row["opportunity_c"] for row in tables["payment_plans"]
    }
    for row in tables["contracts"]:
        if row["id"] in recent_ids:
            row["date_50_of_total_payment_is_made_c"] = row[
                "date_100_of_total_payment_is_made_c"
            ] = None
            row["total_cash_paid_c"] = 1
    for row in tables["instalments"]:
        if row["date_paid_c"] != signed_dates.get(
            contract_id_by_plan[row["payment_c"]]
        ):
            row["installment_amount_c"] = 12_345

    before_df, after_df = (
        jobs.collection_propensity(spark, data)
        for data in (messy_dir, make_data(**tables))
    )
    assert values(after_df, "contract_id", "probability") == values(
        before_df, "contract_id", "probability"
    )
    assert values(after_df, "contract_id", "outcome") != values(
        before_df, "contract_id", "outcome"
    )


def test_rework_risk_uses_mason_history_without_label_leakage(spark, make_data):
    qa_results = {"good": "Pass", "bad": "Redo"}
    history = [
        (f"{mason}{n}", mason, "2026-02-01", result)
        for mason, result in qa_results.items()
        for n in range(30)
    ]
    recent = [
        (f"{mason} {result}", mason, "2026-08-10", result)
        for mason in ("good", "bad", "unseen", None)
        for result in ("Pass", "Redo")
    ]
    data = make_data(
        contracts=[
            make_contract(id=key, mason=mason) for key, mason, _, _ in history + recent
        ],
        inspections=[
            make_inspection(key, date, result)
            for key, _, date, result in history + recent
        ],
    )
    risk = values(jobs.rework_risk(spark, data), "contract_id", "probability")
    assert (
        0
        < risk["good Redo"]
        < risk["unseen Pass"]
        == risk["None Pass"]
        < risk["bad Pass"]
        < 1
    )
    assert all(
        risk[f"{mason} Pass"] == risk[f"{mason} Redo"] for _, mason, _, _ in recent
    )


def test_rework_risk_defaults_to_fifty_percent_without_training_data(spark, make_data):
    contract = make_contract(id="first", area=None, place=None)
    data = make_data(
        contracts=[contract], inspections=[make_inspection("first", "2026-08-10")]
    )
    assert values(jobs.rework_risk(spark, data), "contract_id", "probability") == {
        "first": 0.5
    }
