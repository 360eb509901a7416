"""Yearly budget sheets unpivoted into monthly entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trowel.functions.expressions import aliased_columns
from trowel.functions.numbers import to_decimal
from trowel.sources.snapshot import Snapshot, shared_plan


@shared_plan
def budget_entries(snapshot: Snapshot) -> DataFrame:
    """Return one row per budget sheet and month with a non-null value.

    Top-up sheets repeat a month, so callers must sum the entries. ``branch`` is null for country-level sheets.
    """
    sheet_columns = ("country", "branch", "metric", "budget_year")
    return (
        snapshot.table("budget_plans")
        .selectExpr(
            *sheet_columns, "posexplode(slice(by_month, 1, 12)) AS (position, entry)"
        )
        .filter("entry IS NOT NULL")
        .select(
            *sheet_columns,
            *aliased_columns(
                month="make_date(budget_year, position + 1, 1)",
                figure=to_decimal("entry"),
            ),
        )
    )


@shared_plan
def exchange_rates(snapshot: Snapshot) -> DataFrame:
    """Return the budget rate per USD by country and month. Repeated sheets restate a rate, so rates are not summed."""
    rates = budget_entries(snapshot).filter(
        "branch IS NULL AND metric = 'rate_per_usd'"
    )
    return rates.groupBy("country", "month").agg(
        *aliased_columns(rate_per_usd="max(figure)")
    )
