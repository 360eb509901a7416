"""The weekly fact table shared by the scorecard and the planning page.

Contracts, payments, inspections, timesheets and targets are each scanned once and aggregated to three grains:

* ``unit``: one row per known unit and week, with its additive measures and prorated monthly targets;
* ``person``: a seller's or mason's activity per unit and week, since distinct headcounts are not additive;
* ``country``: timesheet lines and approvals per country and week, regardless of unit.

A page reads the facts several times, so it materialises them first. They can also be precomputed for both pages,
partitioned by country and month, in which case the pages do not scan contracts or timesheets at all.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trowel import config
from trowel.functions.aggregates import sum_where, sum_columns
from trowel.functions.calendar import month_of, start_of_indexed_week, week_index
from trowel.functions.expressions import (
    typed_literal,
    literal,
    aliased_columns,
    is_in,
    only_if,
    within,
)
from trowel.functions.products import IS_SCORED
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    union_by_name,
    fill_nulls_with_zero,
)
from trowel.periods import WEEKS_IN_MONTH, month_start, reporting_periods
from trowel.plans.core.hierarchy import UNIT_KEYS, filter_by_scope, units_with_region
from trowel.plans.core.labour import aggregate_weekly_labour
from trowel.plans.core.targets import monthly_targets
from trowel.plans.scorecard.events import (
    FUNNEL_EVENTS,
    PLANNING_RULES,
    SCORECARD_RULES,
    ReportRules,
    build_weekly_events,
)
from trowel.plans.scorecard.grid import Grid
from trowel.session import in_small_tasks, resolve_job_dir, create_temp_dir
from trowel.sources.editions import VersionedOutput
from trowel.sources.files import Folder
from trowel.sources.snapshot import Snapshot

_FACT_KEYS = ["rules", "grain", *UNIT_KEYS, "week", "person"]
# Partition by a copy of the country column. Partitioning by the join key itself would trigger dynamic partition
# pruning, which duplicates half of the page's plan in every fact scan to try to prune countries the page always needs.
_PARTITION_COLUMNS = ["of_country", "month"]

# Maps each activity to its person ID column and the events that indicate it.
_ACTIVITY_SOURCES = {
    "selling": ("cso_id", ["sold", "collected"]),
    "built": ("mason_id", ["built"]),
    "onsite": ("mason_id", ["onsite"]),
}
_WEEKLY_TARGETS = {
    "is_targeted": "TRUE",
    "build_target": f"build_target * {1 / WEEKS_IN_MONTH}",
    "sqme_target": f"sqme_target * {1 / WEEKS_IN_MONTH}",
    "masons_needed": "min_productive_masons",
    "monthly_standard": "min_build_productivity",
}
_PERSON_LINES = ("work_lines", "pay_lines", "pay")
_COUNTRY_LINES = ("lines", "approved")
# Non-funnel events that feed unit measures. Each needs an extra table or explodes a contract into many weeks.
_EXPENSIVE_EVENTS = ("backlog", "checked", "cashed")


@dataclass(frozen=True)
class WeeklyFacts:
    """Weekly facts for ``grid`` under ``rules``. If ``spans`` is set, rows are replicated for each of those sub-grids.

    If ``unit_rows`` is set, it holds the unit flows in a separate query plan from the ``rows`` used for headcounts.
    """

    grid: Grid
    rules: ReportRules
    rows: DataFrame
    spans: tuple[Grid, ...] = ()
    unit_rows: DataFrame | None = None

    @property
    def in_parts(self) -> bool:
        """Whether metrics should also use separate subplans, so that a query computes only the ones it selects."""
        return self.unit_rows is not None

    @property
    def flows(self) -> list[str]:
        """Names of the ``unit``-grain measures derived from contracts."""
        return list(_flow_measures([self.rules], self.grid.snapshot.today))

    @property
    def keys(self) -> list[str]:
        """Grouping keys required in addition to place and period."""
        return ["span"] if self.spans else []

    @property
    def first_week(self) -> str:
        """SQL expression for the index of the first week in a row's history."""
        first_week_indexes = [span.first_week.index for span in self.spans]
        return (
            f"get({typed_literal(first_week_indexes, 'array<int>')}, span)"
            if first_week_indexes
            else str(self.grid.first_week.index)
        )

    def of(self, *grains: str) -> DataFrame:
        df = (
            self.unit_rows
            if self.in_parts and grains == ("unit",)
            else self.rows.filter(is_in("grain", grains))
        )
        if not self.spans:
            return df
        weeks_by_span = [set(span.weeks) for span in self.spans]
        spans_by_week = [
            [
                span_index
                for span_index, weeks in enumerate(weeks_by_span)
                if week in weeks
            ]
            for week in self.grid.weeks
        ]
        spans_expr = f"get({typed_literal(spans_by_week, 'array<array<int>>')}, week - {self.grid.first_week.index})"
        return df.selectExpr("*", f"explode({spans_expr}) AS span")

    def only(self, *topics: str) -> WeeklyFacts:
        return replace(self, rules=self.rules.only(*topics))


FactSource = Callable[[Grid, ReportRules], WeeklyFacts]


def live_facts(grid: Grid, rules: ReportRules) -> WeeklyFacts:
    """Return the facts as a lazy plan, for results that must stay current and jobs that read each grain once."""
    return WeeklyFacts(grid, rules, _aggregate_weekly_facts(grid, [rules]))


def facts_in_parts(grid: Grid, rules: ReportRules) -> WeeklyFacts:
    """Return the same facts as ``live_facts``, optimised for views, which each query recomputes for its own columns.

    Spark cannot prune a source from a single aggregation over all sources. It can eliminate a left join to an aggregate
    grouped by the join keys if none of its columns are read, so each flow type is joined to the unit weeks that way.
    """

    def restrict_rules(*topics: str) -> ReportRules:
        return rules.only(*(topic for topic in rules.topics if topic in topics))

    unit_facts = _aggregate_weekly_facts(grid, [restrict_rules("region")])
    join_keys = [*UNIT_KEYS, "week"]
    for flow_rules in (
        restrict_rules(*FUNNEL_EVENTS),
        *map(restrict_rules, _EXPENSIVE_EVENTS),
    ):
        if measures := _flow_measures([flow_rules], grid.snapshot.today):
            flows = (
                build_weekly_events(grid, flow_rules)
                .groupBy(*join_keys)
                .agg(*aliased_columns(**measures))
            )
            count_columns = [
                name
                for name, data_type in flows.dtypes
                if name in measures and data_type == "bigint"
            ]
            unit_facts = fill_nulls_with_zero(
                unit_facts.join(flows, join_keys, "left"), count_columns
            )
    headcount_facts = _aggregate_weekly_facts(
        grid, [restrict_rules(*FUNNEL_EVENTS, "onsite", "labour")]
    )
    return WeeklyFacts(
        grid, rules, headcount_facts, unit_rows=_repartition_by_unit(unit_facts)
    )


def fresh_facts(grid: Grid, rules: ReportRules) -> WeeklyFacts:
    """Compute the facts from the current sources and materialise them for the lifetime of the application.

    The output is not partitioned on disk, because its only consumer reads every month. Sorting within partitions lets
    readers skip the row groups of other grains and countries. Tasks are kept small, since a contract of a few bytes
    explodes into many wide weekly rows.
    """
    spark = grid.snapshot.spark
    df = _repartition_by_unit(_aggregate_weekly_facts(grid, [rules]))
    output_dir = f"{create_temp_dir(spark, 'weekly_facts')}/rows"
    with in_small_tasks(df) as facts:
        facts.sortWithinPartitions("grain", *UNIT_KEYS, "person", "week").write.parquet(
            output_dir
        )
    return WeeklyFacts(grid, rules, spark.read.schema(df.schema).parquet(output_dir))


def get_fact_source(spark: SparkSession, store_dir: str | None) -> FactSource:
    """Return a reader for the latest ``weekly_facts`` output under ``store_dir``, or ``fresh_facts`` if it is unset."""
    return (
        FactStore(spark, resolve_job_dir(spark, store_dir, "weekly_facts")).read
        if store_dir
        else fresh_facts
    )


class FactStore:
    """Weekly facts stored at ``path``, partitioned by country and month. Each write is a full overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._editions = VersionedOutput(spark, path)

    def write(self, grid: Grid, pages: Sequence[ReportRules]) -> None:
        df = derive(
            _aggregate_weekly_facts(grid, pages),
            of_country="country",
            month=month_of(start_of_indexed_week("week")),
        )
        with self._editions.replacement() as version_dir, in_small_tasks(df) as facts:
            sorted_facts = facts.hint(
                "rebalance", *_PARTITION_COLUMNS
            ).sortWithinPartitions(*_PARTITION_COLUMNS, "rules", "grain")
            sorted_facts.write.partitionBy(*_PARTITION_COLUMNS).parquet(version_dir)
            manifest = {
                "schema": df.schema.jsonValue(),
                "pages": {
                    rules.name: _get_fact_dependencies(grid, rules) for rules in pages
                },
            }
            Folder(self._spark, version_dir).create_text(
                "_contents.json", json.dumps(manifest)
            )

    def read(self, grid: Grid, rules: ReportRules) -> WeeklyFacts:
        """Read the partitions for ``grid``. Raise if the stored facts are for another day or do not cover the request."""
        version_dir = self._editions.current()
        required = _get_fact_dependencies(grid, rules)
        manifest = json.loads(
            Folder(self._spark, version_dir).read_text("_contents.json")
        )
        available = manifest["pages"].get(rules.name, {})
        if missing := [
            key
            for key in required
            if not set(required[key]) <= set(available.get(key, ()))
        ]:
            raise ValueError(
                f"The facts at {self._editions.path} do not have the {' or '.join(missing)} of this page"
            )
        first_week = grid.first_week
        last_week = grid.last_week
        df = self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            version_dir
        )
        df = df.filter(
            f"{within('month', first_week.month, last_week.month)} AND {within('week', first_week.index, last_week.index)}"
        )
        return WeeklyFacts(
            grid,
            rules,
            filter_by_scope(df, of_country=grid.country, rules=rules.name).drop(
                *_PARTITION_COLUMNS
            ),
        )


def _get_fact_dependencies(grid: Grid, rules: ReportRules) -> dict[str, list]:
    """Return the parameters a page's facts depend on. The window start determines which inspection counts as first."""
    return {
        "day": [grid.snapshot.today.isoformat()],
        "countries": [
            country
            for country in config.COUNTRY_NAMES
            if grid.country in (None, country)
        ],
        "weeks": [week.index for week in grid.weeks],
        "topics": list(rules.topics),
        "first checks": (
            [grid.first_month.isoformat()] if "checked" in rules.topics else []
        ),
    }


def _aggregate_weekly_facts(grid: Grid, pages: Sequence[ReportRules]) -> DataFrame:
    """Aggregate all sources in one pass. Unknown units are dropped afterwards, when there are fewer rows to filter."""
    topics = {topic for rules in pages for topic in rules.topics}
    shared_rows = _build_unit_week_spine(grid)
    measures = {name: f"max({name})" for name in _WEEKLY_TARGETS}
    if "labour" in topics:
        shared_rows = union_by_name(shared_rows, _build_weekly_timesheet_rows(grid))
        measures |= sum_columns([*_PERSON_LINES, *_COUNTRY_LINES])
    source_rows = shared_rows.selectExpr(
        "*",
        f"explode({typed_literal([rules.name for rules in pages], 'array<string>')}) AS rules",
    )
    if any(rules.events for rules in pages):
        source_rows = union_by_name(
            _build_weekly_contract_rows(grid, pages), source_rows
        )
        measures |= _flow_measures(pages, grid.snapshot.today)
        measures |= {
            activity: f"bool_or(activity = {literal(activity)})"
            for activity in _ACTIVITY_SOURCES
        }

    units = (
        units_with_region(grid.snapshot)
        if "region" in topics
        else derive(grid.units, region="STRING(NULL)")
    )
    totals = (
        filter_by_scope(source_rows, country=grid.country)
        .groupBy(*_FACT_KEYS)
        .agg(*aliased_columns(**measures))
    )
    return (
        join_aggregate(totals, derive(units, is_known="TRUE"), UNIT_KEYS)
        .filter("is_known OR grain = 'country'")
        .drop("is_known")
    )


def _repartition_by_unit(facts: DataFrame) -> DataFrame:
    """Co-locate each unit's weeks before a page explodes them across places, periods and blocks.

    The exploded rows can then be aggregated map-side. If spread across many tasks, nearly all of them are shuffled.
    """
    return facts.hint("rebalance", *UNIT_KEYS)


def _build_unit_week_spine(grid: Grid) -> DataFrame:
    """Build a row for every known unit and week, even with no activity, and union the weekly target rows."""
    grid_weeks_expr = f"explode({typed_literal([week.index for week in grid.weeks], 'array<int>')}) AS week"
    month_weeks_expr = f"explode(sequence({week_index('month')}, {week_index('month')} + {WEEKS_IN_MONTH - 1}))"
    weekly_targets = monthly_targets(grid.snapshot).select(
        *UNIT_KEYS, *aliased_columns(**_WEEKLY_TARGETS, week=month_weeks_expr)
    )
    grid_targets = weekly_targets.filter(
        within("week", grid.first_week.index, grid.last_week.index)
    )
    # The unit list is small enough to land in one partition. Rebalance so a single task does not aggregate every week.
    repartitioned = union_by_name(
        grid.units.selectExpr(*UNIT_KEYS, grid_weeks_expr), grid_targets
    ).hint("rebalance", *UNIT_KEYS)
    return derive(repartitioned, grain="'unit'", person="STRING(NULL)")


def _build_weekly_timesheet_rows(grid: Grid) -> DataFrame:
    subtotals = aggregate_weekly_labour(
        grid.snapshot, grid.first_week.start, grid.last_week.end
    )
    grain_flag_expr = "explode(IF(work_lines + pay_lines > 0, array(FALSE, TRUE), array(FALSE))) AS is_personal"
    return subtotals.selectExpr("*", "mason_id AS person", grain_flag_expr).select(
        "country",
        "week",
        *aliased_columns(grain="IF(is_personal, 'person', 'country')"),
        *aliased_columns(
            **{
                name: only_if("is_personal", name)
                for name in ("unit", "person", *_PERSON_LINES)
            }
        ),
        *aliased_columns(
            **{name: only_if("NOT is_personal", name) for name in _COUNTRY_LINES}
        ),
    )


def _build_weekly_contract_rows(grid: Grid, pages: Sequence[ReportRules]) -> DataFrame:
    """Emit each event at unit grain, and again at person grain as the ``activity`` of its seller or mason, if any."""
    actor_exprs = (
        only_if(
            is_in("event", events),
            f"struct({person_column} AS person, {literal(activity)} AS activity)",
        )
        for activity, (person_column, events) in _ACTIVITY_SOURCES.items()
    )
    grain_flag_expr = "explode(IF(actor.person IS NULL, array(FALSE), array(FALSE, TRUE))) AS is_personal"
    return derive(
        derive(
            build_weekly_events(grid, *pages),
            actor=f"coalesce({', '.join(actor_exprs)})",
        ).selectExpr("*", grain_flag_expr),
        grain="IF(is_personal, 'person', 'unit')",
        person=only_if("is_personal", "actor.person"),
        activity=only_if("is_personal", "actor.activity"),
        event=only_if("NOT is_personal", "event"),
    )


def _flow_measures(pages: Sequence[ReportRules], today: date) -> dict[str, str]:
    events = (event for rules in pages for event in rules.events)
    return {
        name: agg_expr
        for event in events
        for name, agg_expr in _event_measures(event, today).items()
    }


def _event_measures(event: str, today: date) -> dict[str, str]:
    """Return the aggregate expressions for an event type. Counts cover jobs only; area and amounts cover every phase."""
    event_condition = f"event = {literal(event)}"

    def count_jobs(condition: str = "TRUE") -> str:
        return f"count_if({event_condition} AND is_job AND {condition})"

    volumes = {
        f"contracts_{event}": count_jobs(),
        f"sqme_{event}": sum_where("scored_sqme", event_condition),
        f"paint_{event}": count_jobs("product = 'Paint'"),
        f"paint_sqme_{event}": sum_where(
            "sqme", f"{event_condition} AND product = 'Paint'"
        ),
    }
    return {
        "sold": {**volumes, "sold_then_paid": count_jobs("collected IS NOT NULL")},
        "collected": {
            **volumes,
            "collected_today": count_jobs(f"collected = {literal(today)}"),
        },
        "built": {
            **volumes,
            "floors_built": count_jobs("product = 'Floor'"),
            "plasters_built": count_jobs("product = 'Plaster'"),
            "other_built": count_jobs(f"NOT {IS_SCORED}"),
            "builds_on_time": count_jobs("build_on_time = 1"),
            "builds_late": count_jobs("build_on_time = 0"),
            "revenue": sum_where("value", event_condition),
        },
        "checked": {"qa_measured": count_jobs(), "qa_passed": count_jobs("qa_passed")},
        "cashed": {"cash_received": sum_where("amount", event_condition)},
        "backlog": {"collected_not_built": count_jobs()},
        "onsite": {},
    }[event]


def weekly_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Write the weekly facts for both the scorecard and the planning page, and return the unit-grain rows.

    The facts cover this year plus the six-month lookback of its first planning page. Given the same ``store_dir``,
    ``period_scorecard`` and ``capacity_focus`` read only the country and month partitions they need, and none of the
    large tables. The ``rules`` column identifies the rule set each row was computed under.
    """
    ytd_grid = Grid.year_to_date(Snapshot(spark, data_dir, today))
    lookback_start = month_start(ytd_grid.first_month, -config.CHOSEN_HISTORY_MONTHS)
    grid = replace(
        ytd_grid, periods=tuple(reporting_periods(lookback_start, today, today))
    )
    store = FactStore(spark, resolve_job_dir(spark, store_dir, "weekly_facts"))
    pages = [SCORECARD_RULES, PLANNING_RULES]
    store.write(grid, pages)
    flow_columns = "contracts_sold contracts_collected contracts_built sqme_built revenue collected_not_built".split()
    unit_facts = fill_nulls_with_zero(
        union_by_name(*(store.read(grid, rules).of("unit") for rules in pages)),
        flow_columns,
    )
    unit_weeks = derive(unit_facts, week_start=start_of_indexed_week("week"))
    return cast_report_types(
        unit_weeks,
        [
            "rules",
            *UNIT_KEYS,
            "week_start",
            *flow_columns,
            "build_target",
            "sqme_target",
        ],
    )
