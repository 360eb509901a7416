"""Monthly profit and loss statements from the ledger. *Burn* is revenue minus costs, so a loss is negative."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import pivot_sums
from trowel.functions.calendar import month_of
from trowel.functions.expressions import literal, aliased_columns, is_in
from trowel.functions.numbers import to_decimal, safe_divide
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import cast_report_types, derive, fill_nulls_with_zero
from trowel.periods import month_end
from trowel.plans.core.budgets import budget_entries, exchange_rates
from trowel.plans.finance.output import (
    COUNTRY_MONTH_KEYS,
    aggregate_area_budgets,
    aggregate_branch_area,
)
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import materialize

BRANCH_MONTH_KEYS = ["country", "branch", "month"]
_BUDGET_COLUMNS = {
    f"{metric}_target": metric for metric in config.BRANCH_BUDGET_METRICS
}

# Accounting posts cost of goods sold (COGS) last, so a month with no COGS is still open.
_BOOKS_CLOSED = "IF(cogs = 0, 0L, 1L)"
_MONTH_LABEL = "date_format(month, 'yyyy-MM (MMM)')"


def _pivot_profit_and_loss(snapshot: Snapshot, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate the ledger through the snapshot month, with one column per profit and loss line."""
    ledger_df = snapshot.table("ledger_lines").filter(
        f"month_start <= {literal(month_end(snapshot.today))}"
    )
    postings_df = derive(
        ledger_df, month=month_of("month_start"), amount=to_decimal("amount_local")
    )
    return postings_df.groupBy(*group_keys).agg(
        *aliased_columns(**pivot_sums("pl_group", "amount", config.LEDGER_GROUPS))
    )


def build_country_statement(snapshot: Snapshot) -> DataFrame:
    """Compute monthly burn and cost to serve per country, deducting district, country and global overheads in turn."""
    built_area_df = (
        aggregate_branch_area(snapshot)
        .groupBy(*COUNTRY_MONTH_KEYS)
        .agg(*aliased_columns(sqme_built="sum(sqme_built)"))
    )
    monthly_df = (
        _pivot_profit_and_loss(snapshot, COUNTRY_MONTH_KEYS)
        .join(built_area_df, COUNTRY_MONTH_KEYS, "left")
        .join(aggregate_area_budgets(snapshot), COUNTRY_MONTH_KEYS, "left")
        .join(exchange_rates(snapshot), COUNTRY_MONTH_KEYS, "left")
    )
    columns_to_convert = ("burn_country", "burn_company", "cts_country", "cts_company")
    return derive(
        monthly_df,
        month_label=_MONTH_LABEL,
        books_closed=_BOOKS_CLOSED,
        burn_branch="revenue - cogs - district_expense",
        burn_country="burn_branch - country_expense",
        burn_company="burn_country - global_expense",
        **{
            f"cts_{layer}": safe_divide(f"burn_{layer}", "sqme_built")
            for layer in ("branch", "country", "company")
        },
        **{
            f"{column}_usd": safe_divide(column, "rate_per_usd")
            for column in columns_to_convert
        },
    )


def build_branch_statement(snapshot: Snapshot) -> DataFrame:
    """Compute monthly actual and budgeted burn per budgeted branch. Missing actuals are 0; missing budgets are null."""
    entries_df = budget_entries(snapshot).filter(
        f"branch IS NOT NULL AND {is_in('metric', config.BRANCH_BUDGET_METRICS)}"
    )
    budgets_df = (
        entries_df.filter(f"month <= {literal(snapshot.today)}")
        .groupBy(*BRANCH_MONTH_KEYS)
        .agg(*aliased_columns(**pivot_sums("metric", "figure", _BUDGET_COLUMNS)))
    )
    budgeted_branches_df = entries_df.select("branch").distinct()
    actuals_df = join_aggregate(
        _pivot_profit_and_loss(snapshot, BRANCH_MONTH_KEYS),
        budgeted_branches_df,
        ["branch"],
        "left_semi",
    )
    close_status_df = _pivot_profit_and_loss(snapshot, COUNTRY_MONTH_KEYS).selectExpr(
        *COUNTRY_MONTH_KEYS, f"{_BOOKS_CLOSED} AS books_closed"
    )
    monthly_df = actuals_df.join(budgets_df, BRANCH_MONTH_KEYS, "full").join(
        aggregate_branch_area(snapshot), BRANCH_MONTH_KEYS, "left"
    )
    for country_lookup_df in (close_status_df, exchange_rates(snapshot)):
        monthly_df = join_aggregate(monthly_df, country_lookup_df, COUNTRY_MONTH_KEYS)
    return derive(
        fill_nulls_with_zero(monthly_df, [*config.LEDGER_GROUPS, "books_closed"]),
        burn="revenue - cogs - district_expense",
        burn_target="revenue_target - cogs_target - district_expense_target",
        cost_to_serve=safe_divide("burn", "sqme_built"),
        cost_to_serve_target=safe_divide("burn_target", "sqme_target"),
        burn_usd=safe_divide("burn", "rate_per_usd"),
        burn_target_usd=safe_divide("burn_target", "rate_per_usd"),
    )


def country_financials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Materialize each country's monthly profit and loss, burn and cost to serve, in local currency and USD.

    Other income is reported but excluded from all burn metrics. The stored table also includes a ``year`` column.
    """
    columns = """country month month_label books_closed revenue cogs district_expense country_expense global_expense
        other_income sqme_built sqme_target rate_per_usd burn_branch burn_country burn_company cts_branch cts_country
        cts_company burn_country_usd burn_company_usd cts_country_usd cts_company_usd"""
    statement_df = cast_report_types(
        build_country_statement(Snapshot(spark, data_dir, today)), columns.split()
    )
    stored_df = materialize(
        derive(statement_df, year="BIGINT(year(month))"),
        "country_financials",
        store_dir,
    )
    return stored_df.select(*statement_df.columns)


def branch_financials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Materialize actual and budgeted burn and cost to serve for each budgeted branch and month.

    Branch costs only include COGS and district overheads, so cost to serve appears lower than at country level.
    ``books_closed`` is determined at country level. The stored table also includes ``year`` and ``month_label``.
    """
    columns = """country branch month books_closed revenue cogs district_expense other_income revenue_target cogs_target
        district_expense_target sqme_target sqme_built rate_per_usd burn burn_target cost_to_serve cost_to_serve_target
        burn_usd burn_target_usd"""
    statement_df = cast_report_types(
        build_branch_statement(Snapshot(spark, data_dir, today)), columns.split()
    )
    labelled_df = derive(
        statement_df, year="BIGINT(year(month))", month_label=_MONTH_LABEL
    )
    return materialize(labelled_df, "branch_financials", store_dir).select(
        *statement_df.columns
    )
