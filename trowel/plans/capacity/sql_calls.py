"""SQL interface to the capacity datasets, with typed arguments.

All four datasets are SQL table functions. A function is planned before its arguments are known, so the scorecard and
planning functions scan their sources for every month. To scan only the requested window, and each source only once,
wrap the call in braces, like a DataFrame placeholder in ``spark.sql``::

    SELECT name, sqme_built
    FROM {period_scorecard('Uganda', DATE '2026-08-01')}
    WHERE is_whole_month

Each signature is registered as a SQL function, so Spark validates and evaluates the arguments, whether positional,
named or computed. The dataset is then built for those values only.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.expressions import literal, named_struct
from trowel.functions.products import register_product_class
from trowel.plans.capacity.constraints import planning_grid
from trowel.plans.capacity.focus import build_planning_page
from trowel.plans.capacity.table_functions import PARAMETERS, register_table_functions
from trowel.plans.scorecard.card import scorecard
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import facts_in_parts, fresh_facts
from trowel.plans.scorecard.grid import Grid
from trowel.plans.workers.roster import WeekSelection, build_roster
from trowel.plans.workers.weekly import weekly_sheet
from trowel.sources.catalog import register_temp_views
from trowel.sources.snapshot import Snapshot
from trowel.sources.templates import format_signature


def _build_scorecard(snapshot: Snapshot, *window) -> DataFrame:
    return scorecard(Grid.of_window(snapshot, *window))


def _build_planning_page(
    snapshot: Snapshot, country: str | None, month: date | None
) -> DataFrame:
    return build_planning_page(
        fresh_facts(planning_grid(snapshot, country, month), PLANNING_RULES)
    )


def _build_roster(
    snapshot: Snapshot,
    country: str | None,
    level: str | None,
    name: str | None,
    *period,
) -> DataFrame:
    return build_roster(
        snapshot, country, level, name, WeekSelection.of(snapshot.today, *period)
    )


_DATASET_BUILDERS = {
    "period_scorecard": _build_scorecard,
    "capacity_focus": _build_planning_page,
    "worker_roster": _build_roster,
    "worker_weekly": weekly_sheet,
}
_PLACEHOLDER_PATTERN = re.compile(
    rf"\{{\s*({'|'.join(_DATASET_BUILDERS)})\s*(\(.*?\))\s*\}}", re.DOTALL
)


def default_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return lazy, unmaterialized DataFrames for the default arguments: all places, last 18 months."""
    return {
        "period_scorecard": scorecard(Grid.of_window(snapshot), facts_in_parts),
        "capacity_focus": build_planning_page(
            facts_in_parts(planning_grid(snapshot, None, None), PLANNING_RULES)
        ),
        "worker_weekly": weekly_sheet(snapshot, None, None, None),
    }


class CapacitySql:
    """Registers the capacity datasets for ``spark.sql`` and runs queries with dataset calls in braces.

    The ``default_views`` are available as ``<name>_all`` in this session and ``global_temp.<name>_all`` in others.
    """

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        register_product_class(snapshot.spark)
        register_table_functions(snapshot)
        for name, view in default_views(snapshot).items():
            register_temp_views(view, f"{name}_all")
        for name, parameters in PARAMETERS.items():
            create_clause = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_arguments({format_signature(parameters)})"
            snapshot.spark.sql(
                f"{create_clause} RETURN {named_struct(**{parameter: parameter for parameter in parameters})}"
            )

    def sql(self, text: str) -> DataFrame:
        """Run the query ``text``. If it has placeholders, escape literal braces by doubling, as in ``spark.sql``."""
        spark, dataframes = self._snapshot.spark, {}

        def bind_placeholder(match: re.Match) -> str:
            name, arguments = match.groups()
            values = spark.sql(f"SELECT {name}_arguments{arguments}").first()[0]
            key = f"{name}_{len(dataframes)}"
            dataframes[key] = _DATASET_BUILDERS[name](self._snapshot, *values)
            return f"{{{key}}}"

        query = _PLACEHOLDER_PATTERN.sub(bind_placeholder, text)
        return spark.sql(query, **dataframes)


def sql_scoped_scorecard(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    month: date | None = None,
    first_month: date | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Register the capacity datasets and query the main scorecard metrics for a country and date range."""
    return CapacitySql(Snapshot(spark, data_dir, today)).sql(f"""
        SELECT country, level, name, month, week_key, n_weeks, contracts_built, sqme_built, sqme_target,
               masons_on_timesheet, collected_not_built, rank_sqme, rank_move, cash_received, qa_measured, qa_passed,
               pct_qa_pass
        FROM {{period_scorecard({literal(country)}, {literal(month)}, {literal(first_month)})}}
        """)
