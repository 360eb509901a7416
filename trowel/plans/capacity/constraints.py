"""Classify each place's bottleneck (sales or builds) and its cause (headcount or productivity)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import case_when_label, case_when
from trowel.functions.numbers import diff_with_tolerance, safe_divide
from trowel.operators.reshape import cast_report_types, derive
from trowel.plans.scorecard.card import build_operating_metrics
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import WeeklyFacts, fresh_facts
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS, Grid
from trowel.sources.snapshot import Snapshot

CONSTRAINT_COLUMNS = """has_targets contracts_sold contracts_collected contracts_built sqme_sold sqme_collected
    sqme_built csos_active masons_on_timesheet masons_assigned masons_paid mason_earnings collected_not_built
    build_target sqme_target sales_target min_masons min_csos masons_to_hire csos_short usual_builds_per_mason
    pct_build_productivity pct_sales_productivity pct_coll_productivity build_coll_ratio constraint_type""".split()
DIAGNOSIS_COLUMNS = [
    "productivity_gap",
    "cso_output_gap",
    "mason_cause",
    "cso_cause",
    "side",
]


def planning_grid(snapshot: Snapshot, country: str | None, month: date | None) -> Grid:
    """Return the week-set grid for ``month`` and the 6 months before it, or the last 18 months, excluding quarters."""
    return Grid.of_window(snapshot, country, month).keeping(
        lambda period: not period.is_quarter
    )


def current_planning_facts(
    spark: SparkSession, data_dir: str, today: date
) -> WeeklyFacts:
    return fresh_facts(
        planning_grid(Snapshot(spark, data_dir, today), None, today), PLANNING_RULES
    )


def build_constraint_rows(facts: WeeklyFacts) -> DataFrame:
    """Compute operating metrics from the planning facts and classify each row's bottleneck."""
    low, high = config.BALANCED_BAND
    constraint_conditions = {
        "NO TARGET SET": "NOT has_targets",
        "NO DATA": "contracts_collected + contracts_built = 0",
        "BUILD MORE": f"contracts_built < {low} * contracts_collected",
        "SELL MORE": f"contracts_built > {high} * contracts_collected",
    }
    return derive(
        build_operating_metrics(facts),
        build_coll_ratio=safe_divide("contracts_built", "contracts_collected"),
        constraint_type=case_when_label(constraint_conditions, otherwise="BALANCED"),
    )


def with_diagnosis(df: DataFrame) -> DataFrame:
    """Add the ``DIAGNOSIS_COLUMNS``, which attribute shortfalls to headcount or productivity.

    An output gap is the required headcount minus the headcount that could deliver the actual output at the standard
    rate. The cause is headcount only when the hiring gap accounts for the entire output gap.
    """

    def output_gap_sql(
        required_headcount: str, actual_output: str, standard_rate: str
    ) -> str:
        return f"greatest({diff_with_tolerance(required_headcount, safe_divide(actual_output, standard_rate))}, 0D)"

    def is_understaffed(to_hire: str, gap: str) -> str:
        return f"{to_hire} > 0 AND {diff_with_tolerance(to_hire, gap)} >= 0"

    def is_below_sales(productivity: str) -> str:
        return f"{diff_with_tolerance(f'coalesce({productivity}, 0)', 'coalesce(pct_sales_productivity, 0)')} < 0"

    mason_causes = {
        "headcount": is_understaffed("masons_to_hire", "productivity_gap"),
        "nobody": "masons_on_timesheet = 0",
    }
    cso_causes = {
        "headcount": is_understaffed("csos_short", "cso_output_gap"),
        "nobody": "csos_active = 0",
        "on standard": "cso_output_gap = 0",
    }
    side_cases = [
        ("constraint_type = 'BUILD MORE'", "'masons'"),
        (
            "constraint_type = 'SELL MORE'",
            f"IF({is_below_sales('pct_coll_productivity')}, 'payments', 'csos')",
        ),
        (
            "constraint_type = 'BALANCED'",
            f"IF({is_below_sales('pct_build_productivity')}, 'masons', 'csos')",
        ),
    ]
    return derive(
        df,
        productivity_gap=output_gap_sql(
            "min_masons", "contracts_built", "usual_builds_per_mason"
        ),
        cso_output_gap=output_gap_sql(
            "min_csos", "contracts_sold", "usual_contracts_per_cso"
        ),
        mason_cause=case_when_label(mason_causes, otherwise="output"),
        cso_cause=case_when_label(cso_causes, otherwise="output"),
        side=case_when(side_cases),
    )


def capacity_constraints(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """For each place and week set of the last seven months, whether selling or building is the bottleneck.

    A place that builds under 85% of what it collects should build more; one that builds over 115% is running down its
    queue and should sell more. Contracts are counted under the planning rules, which are older than the scorecard's.
    """
    constraints_df = build_constraint_rows(
        current_planning_facts(spark, data_dir, today)
    )
    return cast_report_types(constraints_df, [*PLACE_PERIOD_KEYS, *CONSTRAINT_COLUMNS])


def capacity_diagnosis(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Report whether headcount or productivity limits building and selling for each place and week set.

    Low headcount calls for hiring, and low productivity for coaching. ``side`` indicates whether the mason diagnosis,
    the seller diagnosis or late payments explain the row's constraint.
    """
    diagnosis_df = with_diagnosis(
        build_constraint_rows(current_planning_facts(spark, data_dir, today))
    )
    return cast_report_types(diagnosis_df, [*PLACE_PERIOD_KEYS, *DIAGNOSIS_COLUMNS])
