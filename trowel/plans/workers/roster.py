"""The roster report (one row per mason for a selected place and period) and its component queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import (
    value_at_max_weight,
    latest_value,
    sum_where,
    sum_columns,
    sum_where_or_zero,
)
from trowel.functions.calendar import (
    month_of,
    start_of_indexed_week,
    wednesdays,
    week_index,
    week_number,
)
from trowel.functions.countries import CURRENCY, IN_OPERATING_COUNTRY, WEEKLY_BAR
from trowel.functions.expressions import literal, named_struct, select_list
from trowel.functions.numbers import safe_divide
from trowel.operators.reshape import cast_report_types
from trowel.periods import QUARTER_KEY, WEEKS_IN_MONTH, Week, month_start, quarter_start
from trowel.plans.core.contracts import GATE_MILESTONE, placed_contracts
from trowel.plans.core.hierarchy import (
    UNIT_JOIN_CONDITION,
    scope_condition,
    known_units,
    explode_to_places,
)
from trowel.plans.core.inspections import step_checks, verdicts_sql
from trowel.plans.core.labour import SUBTOTAL_RELATIONS, build_subtotals_sql
from trowel.plans.core.people import get_person_names
from trowel.plans.core.targets import monthly_targets
from trowel.plans.scorecard.events import SCORECARD_RULES
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view
from trowel.sources.templates import QueryTemplate, argument

_ALL_WEEKS = "1234"
_INVALID_WEEK_SET_MESSAGE = f"A week set is {QUARTER_KEY!r} or digits from 1 to 4"
_RECENT_PAY_COLUMNS = [
    f"form_pay_{position}" for position in range(1, config.FORM_WEEKS + 1)
]
ROSTER_COLUMNS = """country mason_id unit status timesheets builds_completed sqme_completed revenue builds_on_time
    builds_late pct_on_time jobs_in_hand sqme_in_hand weekly_rate time_needed_weeks earnings is_productive form
    qa_measured qa_passed pct_qa_pass""".split()
_DETAIL_COLUMNS = """level name mason_name unit_parent weeks currency weekly_threshold threshold pct_of_threshold
    period_start period_end wednesdays""".split()


def _get_fallback_names(snapshot: Snapshot) -> DataFrame:
    """Return names for masons with none on their timesheets. Empty without a people table, so IDs are used."""
    if snapshot.has("people"):
        return get_person_names(snapshot, "mason")
    return snapshot.spark.sql(
        "SELECT STRING(NULL) AS mason_id, STRING(NULL) AS mason_name WHERE FALSE"
    )


_RELATIONS = {
    **SUBTOTAL_RELATIONS,
    "contracts": lambda snapshot: placed_contracts(snapshot).filter(
        "is_master AND mason_id IS NOT NULL"
    ),
    "checks": step_checks,
    "units": known_units,
    "places": lambda snapshot: explode_to_places(known_units(snapshot)),
    "targets": monthly_targets,
    "names": _get_fallback_names,
}


@dataclass(frozen=True)
class WeekSelection:
    """The weeks a roster covers: indexes ``first_week`` to ``last_week``, filtered to the week ``numbers``.

    Future weeks are excluded. Work and pay count only in selected weeks, while builds count over the full range,
    including gaps. All fields except ``today`` are SQL expressions.
    """

    first_week: str
    last_week: str
    numbers: str
    wednesdays: str
    today: date

    @classmethod
    def of(
        cls,
        today: date,
        start: date | None = None,
        end: date | None = None,
        week_set: str | None = None,
    ) -> WeekSelection:
        """Select the weeks in ``week_set`` (e.g. ``'13'``, or ``'Q'`` for all) in months ``start`` through ``end``.

        Defaults to quarter to date.
        """
        week_numbers = _ALL_WEEKS if week_set in (None, "", QUARTER_KEY) else week_set
        if not set(week_numbers) <= set(_ALL_WEEKS):
            raise ValueError(f"{_INVALID_WEEK_SET_MESSAGE}, not {week_set!r}")
        end = min(end or today, today)
        candidates = Week.of(month_start(start or quarter_start(end))).through(
            Week.of(end)
        )
        return cls.of_weeks(
            [week for week in candidates if str(week.number) in week_numbers],
            today,
            week_numbers,
        )

    @classmethod
    def of_weeks(
        cls, weeks: list[Week], today: date, week_numbers: str = _ALL_WEEKS
    ) -> WeekSelection:
        if not weeks:
            raise ValueError("None of the chosen weeks has started")
        pay_days = sum(week.wednesdays for week in weeks)
        return cls(
            *map(literal, (weeks[0].index, weeks[-1].index, week_numbers, pay_days)),
            today,
        )

    @classmethod
    def of_parameters(
        cls, today: date, start: str, end: str, week_set: str
    ) -> WeekSelection:
        """Like ``of``, but takes SQL expressions. If no selected week has started, ``first_week > last_week``."""
        week_numbers = f"""CASE
            WHEN coalesce({week_set}, '') IN ('', {literal(QUARTER_KEY)}) THEN '{_ALL_WEEKS}'
            WHEN translate({week_set}, '{_ALL_WEEKS}', '') = '' THEN {week_set}
            ELSE raise_error({literal(_INVALID_WEEK_SET_MESSAGE)})
        END"""

        def first_selected_offset(week_order: str) -> str:
            """Return SQL for the zero-based offset of the first selected week number in ``week_order``."""
            return f"(regexp_instr({week_order}, '[' || {week_numbers} || ']') - 1)"

        end = f"least({end}, {literal(today)})"
        first_month = f"coalesce({month_of(start)}, trunc({end}, 'quarter'))"
        reverse_order = f"substr('{_ALL_WEEKS[::-1] * 2}', {WEEKS_IN_MONTH + 1} - {week_number(end)})"
        first_week = f"({week_index(first_month)} + {first_selected_offset(literal(_ALL_WEEKS))})"
        last_week = f"({week_index(end)} - {first_selected_offset(reverse_order)})"
        pay_days = f"IF({_is_selected_week(week_numbers, 'w')}, {wednesdays(_week_start_date('w'), _week_end_date('w'))}, 0)"
        return cls(
            first_week,
            last_week,
            week_numbers,
            f"aggregate(sequence({first_week}, {last_week}), 0L, (n, w) -> n + {pay_days})",
            today,
        )

    @property
    def start(self) -> str:
        return _week_start_date(self.first_week)

    @property
    def end(self) -> str:
        return f"least({_week_end_date(self.last_week)}, {literal(self.today)})"


def _week_start_date(week: str) -> str:
    return start_of_indexed_week(f"({week})")


def _week_end_date(week: str) -> str:
    return f"date_sub({_week_start_date(f'{week} + 1')}, 1)"


def _is_selected_week(week_numbers: str, week: str) -> str:
    return f"contains({week_numbers}, STRING({week} % {WEEKS_IN_MONTH} + 1))"


def _build_labour_sql(
    snapshot: Snapshot, selection: WeekSelection, units_sql: str
) -> str:
    """Build SQL for each mason's work, pay, primary unit, latest name and recent weekly pay in one timesheet scan.

    Recent pay covers the five weeks ending with the last selected week, across month boundaries.
    """
    derived_columns = {
        "week": week_index("day"),
        "is_chosen": f"week >= {selection.first_week} AND {_is_selected_week(selection.numbers, 'week')}",
        "form_position": f"week - {selection.last_week} + {config.FORM_WEEKS}",
    }
    aggregates = {
        "timesheets": "count_if(is_chosen AND NOT is_pay)",
        "earnings": sum_where("pay", "is_chosen"),
        **{
            column: sum_where_or_zero("pay", f"form_position = {position}")
            for position, column in enumerate(_RECENT_PAY_COLUMNS, start=1)
        },
    }
    scan_start = _week_start_date(
        f"least({selection.first_week}, {selection.last_week} - {config.FORM_WEEKS - 1})"
    )
    group_keys = {"typed_name": "mason"}
    measures = {**aggregates, "last_seen": "max(day)"}
    latest_name = latest_value("typed_name", "last_seen")
    return f"""
        SELECT country, mason_id,
            {select_list(**sum_columns(aggregates), typed_name=latest_name, work_unit=value_at_max_weight("unit", "nullif(timesheets, 0)"))}
        FROM (
            SELECT country, unit, mason_id, {select_list(**sum_columns(aggregates), typed_name=latest_name)},
                max(last_seen) FILTER (WHERE typed_name IS NOT NULL) AS last_seen
            FROM ({build_subtotals_sql(snapshot, scan_start, selection.end, group_keys, measures, **derived_columns)})
            GROUP BY country, unit, mason_id
        ) AS own
        LEFT SEMI JOIN {units_sql} AS place ON {UNIT_JOIN_CONDITION}
        GROUP BY country, mason_id
    """


def _with_recent_performance(masons_sql: str, selection: WeekSelection) -> str:
    """Add a ``weeks`` array to a mason labour query: each recent week's pay against its threshold, oldest first."""
    week_structs = []
    for position, column in enumerate(_RECENT_PAY_COLUMNS, start=1):
        week = f"(last_week - {config.FORM_WEEKS - position})"
        pay = f"coalesce({column}, 0)"
        start = f"form_start_{position}"
        end = f"date_sub(form_start_{position + 1}, 1)"
        threshold = f"{WEEKLY_BAR} * {wednesdays(start, end)}"
        week_structs.append(
            named_struct(
                position=f"{position}L",
                week_start=start,
                week_end=end,
                week_label=f"concat('W', {week_number(start)}, date_format({start}, ' MMM'))",
                is_complete=f"{end} < {literal(selection.today)}",
                is_selected=f"{week} >= first_week AND {_is_selected_week('numbers', week)}",
                earnings=f"DOUBLE({pay})",
                threshold=f"DOUBLE({threshold})",
                pct_of_threshold=safe_divide(pay, threshold),
                is_productive=f"{pay} >= {threshold}",
            )
        )
    selection_columns = {
        "first_week": selection.first_week,
        "last_week": selection.last_week,
        "numbers": selection.numbers,
    }
    positions = range(1, config.FORM_WEEKS + 2)
    week_starts = {
        f"form_start_{position}": _week_start_date(
            f"last_week + {position} - {config.FORM_WEEKS}"
        )
        for position in positions
    }
    with_dates_sql = f"SELECT *, {select_list(**selection_columns, **week_starts)} FROM ({masons_sql})"
    return (
        f"SELECT *, array({', '.join(week_structs)}) AS weeks FROM ({with_dates_sql})"
    )


def _build_workload_sql(selection: WeekSelection, units_sql: str) -> str:
    """Build SQL for each mason's completed work in the period and backlog of buildable jobs at period end."""
    end = selection.end
    buildable_date = f"coalesce({GATE_MILESTONE}, signed)"
    aggregates = select_list(
        builds_completed="count_if(is_done AND is_job)",
        builds_on_time="count_if(is_done AND is_job AND build_on_time = 1)",
        builds_late="count_if(is_done AND is_job AND build_on_time = 0)",
        pct_on_time=safe_divide("builds_on_time", "builds_on_time + builds_late"),
        sqme_completed=sum_where_or_zero("scored_sqme", "is_done"),
        revenue=sum_where_or_zero("value", "is_done"),
        jobs_in_hand="count_if(is_in_hand AND is_job)",
        sqme_in_hand=sum_where_or_zero("scored_sqme", "is_in_hand"),
        built_unit="min(unit) FILTER (WHERE is_done)",
        hand_unit="min(unit) FILTER (WHERE is_in_hand)",
    )
    return f"""
        SELECT country, mason_id, {aggregates}
        FROM (
            SELECT *, {end} AS last_day,
                completed >= {selection.start} AND completed <= last_day AS is_done,
                {buildable_date} >= date_sub(last_day, {config.ONSITE_DAYS}) AND {buildable_date} <= last_day
                    AND (completed IS NULL OR completed > last_day) AS is_in_hand
            FROM {{contracts}}
            WHERE {SCORECARD_RULES.counted}
        ) AS own
        LEFT SEMI JOIN {units_sql} AS place ON {UNIT_JOIN_CONDITION}
        WHERE is_done OR is_in_hand
        GROUP BY country, mason_id
    """


def _build_quality_sql(snapshot: Snapshot, end: str) -> str:
    """Build SQL for first-inspection results per mason in the 90 days to ``end``. A month is too small a sample."""
    return f"""
        SELECT country, mason_id,
            count(*) AS qa_measured, count_if(qa_passed) AS qa_passed, avg(DOUBLE(qa_passed)) AS pct_qa_pass
        FROM {{contracts}}
        JOIN ({verdicts_sql(snapshot, f"date_sub({end}, {config.SKILL_SCAN_DAYS})", end)}) USING (contract_id)
        WHERE {IN_OPERATING_COUNTRY} AND qa_date >= date_sub({end}, {config.SKILL_DAYS})
        GROUP BY country, mason_id
    """


def _build_unit_rates_sql(day: str) -> str:
    """Build SQL for each known unit's district and weekly target area per mason in the month of ``day``."""
    return f"""
        SELECT country, unit, district AS unit_parent, weekly_rate
        FROM {{units}}
        LEFT JOIN (
            SELECT country, unit,
                {safe_divide("sqme_target", "min_productive_masons")} / {config.WEEKS_PER_MONTH} AS weekly_rate
            FROM {{targets}}
            WHERE month = {month_of(day)}
        ) USING (country, unit)
    """


def build_roster_template(
    snapshot: Snapshot, country: str, level: str, name: str, selection: WeekSelection
) -> QueryTemplate:
    """Build the query for masons with work, builds or open jobs. Place filters are SQL; null matches all places."""
    units_sql = f"(SELECT country, unit FROM {{places}} WHERE {scope_condition(country=country, level=level, name=name)})"
    labour_sql, workload_sql, quality_sql = (
        f"(SELECT * FROM ({subquery}) WHERE {scope_condition(country=country)})"
        for subquery in (
            _build_labour_sql(snapshot, selection, units_sql),
            _build_workload_sql(selection, units_sql),
            _build_quality_sql(snapshot, selection.end),
        )
    )
    masons_sql = f"""
        SELECT own.*, unit_parent, weekly_rate, mason_name AS known_name
        FROM (
            SELECT *, coalesce(work_unit, built_unit, hand_unit) AS unit
            FROM {labour_sql} FULL JOIN {workload_sql} USING (country, mason_id) LEFT JOIN {quality_sql} USING (country, mason_id)
            WHERE timesheets > 0 OR builds_completed > 0 OR jobs_in_hand > 0
        ) AS own
        LEFT JOIN ({_build_unit_rates_sql(selection.end)}) AS place ON {UNIT_JOIN_CONDITION}
        LEFT JOIN {{names}} AS person ON own.mason_id = person.mason_id
    """
    count_columns = "timesheets builds_completed builds_on_time builds_late jobs_in_hand qa_measured qa_passed".split()
    amount_columns = ["earnings", "sqme_completed", "revenue", "sqme_in_hand"]
    threshold = f"{WEEKLY_BAR} * wednesdays"
    output_columns = {
        **{column: column for column in (*ROSTER_COLUMNS, *_DETAIL_COLUMNS)},
        **{column: f"coalesce({column}, 0)" for column in count_columns},
        **{column: f"DOUBLE(coalesce({column}, 0))" for column in amount_columns},
        "status": "IF(timesheets > 0 OR builds_completed > 0, 'Working', 'Assigned, not started')",
        "time_needed_weeks": safe_divide("sqme_in_hand", "weekly_rate"),
        "is_productive": f"coalesce(earnings, 0) >= {threshold}",
        "form": "array_join(transform(weeks, week -> IF(week.is_productive, 'Y', 'N')), '')",
        "level": level,
        "name": name,
        "mason_name": "coalesce(typed_name, known_name, mason_id)",
        "currency": CURRENCY,
        "weekly_threshold": f"DOUBLE({WEEKLY_BAR})",
        "threshold": f"DOUBLE({threshold})",
        "pct_of_threshold": safe_divide("coalesce(earnings, 0)", threshold),
        "period_start": _week_start_date("first_week"),
        "period_end": f"least({_week_end_date('last_week')}, {literal(selection.today)})",
    }
    query = f"""
        SELECT {select_list(**output_columns)}
        FROM (SELECT *, BIGINT({selection.wednesdays}) AS wednesdays FROM ({_with_recent_performance(masons_sql, selection)}))
        WHERE first_week <= last_week
    """
    return QueryTemplate(snapshot, query, _RELATIONS)


def build_roster(
    snapshot: Snapshot,
    country: str | None,
    level: str | None,
    name: str | None,
    selection: WeekSelection,
) -> DataFrame:
    """Run the ``build_roster_template`` query for the given places."""
    return build_roster_template(
        snapshot, *map(argument, (country, level, name)), selection
    ).run()


def worker_roster(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    level: str | None = None,
    name: str | None = None,
    start: date | None = None,
    end: date | None = None,
    week_set: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Report each mason's status, output, backlog, pay, five-week performance and quality for a place and period.

    Defaults to whole countries, quarter to date. The published view also includes each mason's latest name
    and an ordered array of recent weekly performance.
    """
    roster_df = build_roster(
        Snapshot(spark, data_dir, today),
        country,
        level,
        name,
        WeekSelection.of(today, start, end, week_set),
    )
    return publish_view(roster_df, "worker_roster").selectExpr(*ROSTER_COLUMNS)


def worker_work_in_hand(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Report each mason's completed work this quarter and remaining backlog.

    An unfinished job counts as backlog for 90 days after it becomes buildable, regardless of project status.
    """
    workload_sql = _build_workload_sql(WeekSelection.of(today), "{units}")
    return cast_report_types(
        QueryTemplate(Snapshot(spark, data_dir, today), workload_sql, _RELATIONS).run()
    )


def worker_form_guide(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Report each active mason's last five weeks of pay against each week's threshold, including empty weeks.

    This distinguishes one bad week from a trend. A long fourth week can have two pay days, doubling its threshold.
    """
    snapshot = Snapshot(spark, data_dir, today)
    selection = WeekSelection.of_weeks(
        Week.of(today).shifted(1 - config.FORM_WEEKS).through(Week.of(today)), today
    )
    template = QueryTemplate(
        snapshot,
        _with_recent_performance(
            _build_labour_sql(snapshot, selection, "{units}"), selection
        ),
        _RELATIONS,
    )
    weekly_df = template.run().selectExpr("country", "mason_id", "inline(weeks)")
    return weekly_df.drop("week_end", "is_selected", "pct_of_threshold")


def worker_quality(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Report each mason's first-inspection pass rate over the last 90 days, as a proxy for skill."""
    snapshot = Snapshot(spark, data_dir, today)
    return QueryTemplate(
        snapshot, _build_quality_sql(snapshot, literal(today)), _RELATIONS
    ).run()
