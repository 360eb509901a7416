"""Contract eligibility rules for the scorecard, and weekly contract events such as sold, paid, built or in backlog."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import (
    explode_dates,
    start_of_indexed_week,
    week_ends_between,
    week_index,
)
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, only_if, within
from trowel.operators.joins import join_aggregate, fill_gaps
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import UNIT_KEYS, filter_by_scope
from trowel.plans.core.inspections import (
    first_checks_lookback_start,
    first_pass_verdicts,
)
from trowel.plans.core.payments import get_live_plans, filter_valid_instalments
from trowel.plans.scorecard.grid import Grid
from trowel.sources.snapshot import Snapshot

FUNNEL_EVENTS = ("sold", "collected", "built")
STOCK_EVENTS = ("onsite", "backlog")
CONTRACT_EVENTS = (*FUNNEL_EVENTS, *STOCK_EVENTS, "checked", "cashed")

_IS_BUILD_WORK = f"is_live AND {IN_OPERATING_COUNTRY} AND NOT is_house"
_CAN_BE_ON_SITE = "mason_id IS NOT NULL AND (completed IS NOT NULL OR associated_project_status = 'In Progress')"


@dataclass(frozen=True)
class ReportRules:
    """A page's ``topics`` and its rules for counting contracts, as SQL expressions over ``placed_contracts``.

    Valid topics are ``CONTRACT_EVENTS``, "labour" and "region". Only the tables they require are read.
    """

    name: str
    topics: tuple[str, ...]
    counted: str
    collected: str = "collected"
    scored_sqme: str = "scored_sqme"
    stops_today: bool = True

    @property
    def events(self) -> list[str]:
        return [topic for topic in self.topics if topic in CONTRACT_EVENTS]

    def only(self, *topics: str) -> ReportRules:
        return replace(self, topics=topics)


SCORECARD_RULES = ReportRules(
    name="scorecard",
    topics=(*CONTRACT_EVENTS, "labour", "region"),
    counted=f"is_master AND {_IS_BUILD_WORK} AND NOT is_contractor",
)
# Planning uses the legacy rules that its targets were set under. It counts first phases only, includes contractors and
# scores the area of every product. The collection date is the recorded milestone date, unadjusted, and future dates
# within the current week are included.
PLANNING_RULES = ReportRules(
    name="planning",
    topics=(*FUNNEL_EVENTS, *STOCK_EVENTS, "labour"),
    counted=f"is_master AND {_IS_BUILD_WORK} AND is_job",
    collected="IF(product = 'Floor', d50, d100)",
    scored_sqme="sqme",
    stops_today=False,
)


def build_weekly_events(grid: Grid, *pages: ReportRules) -> DataFrame:
    """Return one row per contract, ``event``, applicable grid ``week`` and rule set (``rules``).

    Contracts are scanned once for all rule sets. They are repartitioned by unit before the explode, so the exploded
    rows can be aggregated map-side. A "cashed" row holds one payment plan's weekly ``amount``.
    """
    snapshot = grid.snapshot
    events = {event for rules in pages for event in rules.events}
    contracts = filter_by_scope(
        placed_contracts(snapshot).filter(_IS_BUILD_WORK), country=grid.country
    )
    if "checked" in events:
        qa_results = first_pass_verdicts(
            snapshot, first_checks_lookback_start(grid.first_month), snapshot.today
        )
        contracts = contracts.join(qa_results, "contract_id", "left")
    eligibility_flags = {f"counts_in_{rules.name}": rules.counted for rules in pages}
    if "cashed" in events:
        # Join payments to a duplicate of each contract row, which is excluded from all other events.
        duplicated_contracts = contracts.selectExpr(
            "*", "explode(array(FALSE, TRUE)) AS is_payer"
        )
        contracts = duplicated_contracts.join(
            _aggregate_weekly_plan_payments(grid), ["contract_id", "is_payer"], "left"
        )
        eligibility_flags = {
            name: f"{condition} AND NOT is_payer"
            for name, condition in eligibility_flags.items()
        }

    variants, event_conditions = [], []
    for rules in pages:
        rule_columns = {
            "rules": literal(rules.name),
            "collected": rules.collected,
            "scored_sqme": rules.scored_sqme,
        }
        event_specs = {
            event: _event_condition_and_weeks(grid, rules, event)
            for event in rules.events
        }
        variants += [
            {**rule_columns, "event": literal(event), "weeks": only_if(*spec)}
            for event, spec in event_specs.items()
        ]
        event_conditions += [f"({condition})" for condition, _ in event_specs.values()]
    repartitioned = (
        derive(contracts, **eligibility_flags)
        .filter(" OR ".join(event_conditions))
        .hint("rebalance", *UNIT_KEYS)
    )
    return explode_variants(
        repartitioned, ["* EXCEPT (collected, scored_sqme)"], variants
    ).selectExpr("*", "explode(weeks) AS week")


def _event_condition_and_weeks(
    grid: Grid, rules: ReportRules, event: str
) -> tuple[str, str]:
    """Return SQL expressions for whether a contract can have ``event`` in the grid, and for its array of weeks."""
    first_week = grid.first_week
    last_week = grid.last_week
    eligibility_flag = f"counts_in_{rules.name}"
    if event == "cashed":
        # Payments on old or lost contracts still count as cash received.
        return "cashed_week IS NOT NULL AND NOT is_contractor", "array(cashed_week)"
    if event not in STOCK_EVENTS:
        event_date = {
            "sold": "signed",
            "collected": rules.collected,
            "built": "completed",
            "checked": "qa_date",
        }[event]
        end_date = (
            min(last_week.end, grid.snapshot.today)
            if rules.stops_today
            else last_week.end
        )
        return (
            f"{eligibility_flag} AND {within(event_date, first_week.start, end_date)}",
            f"array({week_index(event_date)})",
        )
    # A job counts towards a stock at each week end from its start date until it is completed or exceeds the maximum age.
    stock_condition, start_date, max_age_days = {
        "onsite": (
            _CAN_BE_ON_SITE,
            f"coalesce({rules.collected}, signed)",
            config.ONSITE_DAYS,
        ),
        "backlog": ("TRUE", rules.collected, config.BACKLOG_DAYS),
    }[event]
    condition = f"{eligibility_flag} AND is_job AND {stock_condition} AND {within(start_date, first_week.start - timedelta(max_age_days), last_week.end)}"
    return condition, week_ends_between(
        start_date,
        f"least(date_add({start_date}, {max_age_days + 1}), completed)",
        first_week,
        last_week,
    )


def _aggregate_weekly_plan_payments(grid: Grid) -> DataFrame:
    """Sum payments by live plan and week. Aggregating before the join avoids skew from the suspense plan."""
    snapshot = grid.snapshot
    return (
        filter_valid_instalments(
            snapshot.dated("instalments", grid.first_week.start, grid.last_week.end),
            snapshot.today,
        )
        .groupBy("plan_id", *aliased_columns(week=week_index("paid_on")))
        .agg(*aliased_columns(amount="sum(amount)"))
        .join(get_live_plans(snapshot), "plan_id")
        .selectExpr("contract_id", "TRUE AS is_payer", "week AS cashed_week", "amount")
    )


def scorecard_drilldown(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return the contracts behind this year's scorecard metrics, with one row per contract, event and week."""
    grid = Grid.year_to_date(Snapshot(spark, data_dir, today))
    all_events = build_weekly_events(
        grid, SCORECARD_RULES.only(*FUNNEL_EVENTS, "checked", *STOCK_EVENTS)
    )
    events = derive(
        join_aggregate(all_events, grid.units, UNIT_KEYS, "left_semi"),
        week_start=start_of_indexed_week("week"),
    )
    return cast_report_types(
        events,
        "contract_id event week_start country unit cso_id mason_id product is_job sqme".split(),
    )


def week_end_stocks(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count on-site jobs, on-site masons and paid but unbuilt jobs per unit at the end of each week this year.

    A job and its mason count as on site for at most 90 days after it became buildable, and it stays in the backlog for
    at most a year after payment. Older jobs are treated as stale records.
    """
    grid = Grid.year_to_date(Snapshot(spark, data_dir, today))
    stocks = (
        build_weekly_events(grid, SCORECARD_RULES.only(*STOCK_EVENTS))
        .groupBy(*UNIT_KEYS, "week", "mason_id")
        .agg(
            *aliased_columns(
                onsite="count_if(event = 'onsite')",
                backlog="count_if(event = 'backlog')",
            )
        )
        .groupBy(*UNIT_KEYS, "week")
        .agg(
            *aliased_columns(
                jobs_onsite="sum(onsite)",
                masons_onsite="count_if(onsite > 0)",
                backlog_jobs="sum(backlog)",
            )
        )
    )
    week_ends = explode_dates(
        week.end for week in grid.first_week.through(grid.last_week)
    )
    unit_weeks = derive(
        grid.units.selectExpr(*UNIT_KEYS, f"{week_ends} AS week_end"),
        week=week_index("week_end"),
    )
    columns = [*UNIT_KEYS, "week_end", "jobs_onsite", "masons_onsite", "backlog_jobs"]
    return cast_report_types(
        fill_gaps(unit_weeks, [*UNIT_KEYS, "week"], stocks), columns
    )
