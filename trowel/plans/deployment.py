"""The datasets deployed under stable names, which any session of the application reads in plain SQL.

Eleven are views over the named sources and hold no rows, so they are always current. The four that come from the ledger
and the budget are stored, and change only when they are rebuilt.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import literal
from trowel.functions.numbers import to_decimal
from trowel.operators.reshape import union_by_name
from trowel.plans.agents.cash import agent_cash_daily
from trowel.plans.agents.performance import (
    agent_monthly_branch,
    agent_monthly_territory,
)
from trowel.plans.agents.staff import agent_headcount
from trowel.plans.capacity.monthly import (
    branch_builds_monthly,
    territory_capacity_monthly,
)
from trowel.plans.capacity.sql_calls import default_views
from trowel.plans.core.targets import branch_capacity_targets
from trowel.plans.finance.budget import country_budget
from trowel.plans.finance.output import completed_value_daily
from trowel.plans.finance.statements import branch_financials, country_financials
from trowel.plans.journey.stages import customer_journey
from trowel.session import (
    checkpoint_df,
    resolve_job_dir,
    get_shared_dir,
    create_isolated_session,
)
from trowel.sources.catalog import SourceCatalog, register_temp_views
from trowel.sources.snapshot import Snapshot

DATABASE = "operations"
SOURCE_TABLES = """contracts locations people payment_plans instalments timesheets inspections unit_targets budget_plans
    ledger_lines""".split()

# Every dataset, with the column whose sum shows at a glance whether it holds what it should.
CONTROL_COLUMNS = {
    "period_scorecard": "sqme_built",
    "capacity_focus": "sqme_built",
    "worker_weekly": "builds_completed",
    "territory_capacity_monthly": "builds_completed",
    "branch_builds_monthly": "builds",
    "customer_journey": "outstanding_amount",
    "completed_value_daily": "completed_value",
    "agent_cash_daily": "cash_received",
    "agent_monthly_territory": "sqme_sold",
    "agent_monthly_branch": "sqme_sold",
    "agent_headcount": "csos",
    "country_financials": "sqme_built",
    "branch_financials": "sqme_built",
    "branch_capacity_targets": "build_target",
    "country_budget": "target_value",
}
# Each of these leaves a view of its own name with all its columns.
_VIEW_JOBS = (
    territory_capacity_monthly,
    branch_builds_monthly,
    customer_journey,
    completed_value_daily,
    agent_cash_daily,
    agent_monthly_territory,
    agent_monthly_branch,
    agent_headcount,
)
_MAX_CONCURRENT_JOBS = 4


class Deployment:
    """The datasets as ``global_temp.<name>``, over the source tables of ``database``. An application has one.

    The stored datasets are also ``<database>.<name>``, which with a persistent catalog outlasts the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DATABASE,
        store_dir: str | None = None,
        today: date = config.SNAPSHOT_DAY,
    ):
        self._store_dir = resolve_job_dir(spark, store_dir, database)
        self._today = today
        self._session = create_isolated_session(spark)
        # A view lives as long as the application, so it must not remember which files its sources once had.
        self._session.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", "0")
        self.sources = SourceCatalog(
            self._session, database, f"{self._store_dir}/sources"
        )
        self._session.catalog.setCurrentDatabase(database)

    def load_sources(self, snapshot: Snapshot) -> None:
        """Let the named sources become the tables of ``snapshot``. A schema mismatch stops it before any is changed."""
        tables = {name: snapshot.table(name) for name in SOURCE_TABLES}
        _run_concurrently(
            lambda name: self.sources.load(name, tables[name]), SOURCE_TABLES
        )

    def publish_views(self) -> None:
        """Declare the views. They need no publishing again when a source changes, but only for a new ``today``."""
        session = self._session
        data_dir = self.sources.data_dir
        views = default_views(Snapshot(session, data_dir, self._today))
        for job in _VIEW_JOBS:
            job(
                session,
                data_dir,
                **({} if job is completed_value_daily else {"today": self._today}),
            )
            views[job.__name__] = session.table(job.__name__)
        for name, view in views.items():
            register_temp_views(view, name)

    def rebuild_stored(self) -> None:
        """Rebuild the stored datasets from the sources. One that fails keeps its old rows and stops no other."""
        year = {"year": max(config.PLAN_YEAR, self._today.year)}
        options = {
            country_financials: {"today": self._today},
            branch_financials: {"today": self._today},
            branch_capacity_targets: year,
            country_budget: year,
        }

        def rebuild(job: Callable[..., DataFrame]) -> None:
            job(
                self._session,
                self.sources.data_dir,
                store_dir=self._store_dir,
                **options[job],
            )
            self._session.sql(
                f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {job.__name__} AS TABLE {job.__name__}"
            )

        _run_concurrently(rebuild, options)


def compute_control_totals(reader: SparkSession) -> DataFrame:
    """What ``reader``, knowing only the names, finds in each dataset and country: its rows and its control total."""

    def totals(name: str) -> DataFrame:
        has_country = "country" in reader.table(f"global_temp.{name}").columns
        country = "country" if has_country else literal(config.TERRITORY_COUNTRY)
        query = f"""
            SELECT {literal(name)} AS dataset, {country} AS country,
                count(*) AS row_count, DOUBLE(sum({to_decimal(CONTROL_COLUMNS[name])})) AS control_total
            FROM global_temp.{name}
            GROUP BY 2
        """
        return checkpoint_df(reader.sql(query))

    get_shared_dir(reader)
    return union_by_name(*_run_concurrently(totals, CONTROL_COLUMNS))


def _run_concurrently(step: Callable, items: Iterable) -> list:
    """Run every step, a few at a time, and then raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        runs = [pool.submit(step, item) for item in items]
    return [run.result() for run in runs]


def publish_datasets(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Deploy fifteen datasets as ``global_temp.<name>``, and return control totals as another session reads them.

    The tables of a data folder are first loaded as the named sources of ``database``; with ``catalog:<database>`` they
    are used where they are. The views follow their sources from then on, and the stored datasets each rebuild.
    Datasets without a country column are Rwanda's.
    """
    snapshot = Snapshot(spark, data_dir, today)
    deployment = Deployment(spark, snapshot.database or database, store_dir, today)
    if not snapshot.database:
        deployment.load_sources(snapshot)
    elif fixed := [
        name for name in SOURCE_TABLES if not deployment.sources.can_be_followed(name)
    ]:
        warnings.warn(
            f"Views will not follow {', '.join(fixed)}, which are no partitioned tables.",
            stacklevel=2,
        )
    deployment.publish_views()
    deployment.rebuild_stored()
    return compute_control_totals(create_isolated_session(spark))
