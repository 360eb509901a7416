"""Mappings from locations to the organisational hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trowel import config
from trowel.functions.countries import IN_BRANCH_COUNTRY, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import case_when, literal, aliased_columns
from trowel.functions.text import trim_to_null
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import derive
from trowel.sources.snapshot import Snapshot, shared_plan

_PLACE_COLUMNS = ("location_id", "country", "district", "territory", "branch", "unit")


@shared_plan
def _load_locations(snapshot: Snapshot) -> DataFrame:
    district_is_branch = f"country = {literal(config.DISTRICT_IS_BRANCH_COUNTRY)}"
    branch = case_when(
        [
            (IN_TERRITORY_COUNTRY, "district"),
            (
                district_is_branch,
                f"coalesce({trim_to_null('branch_c')}, {trim_to_null('district')})",
            ),
            (IN_BRANCH_COUNTRY, trim_to_null("branch_c")),
        ]
    )
    column_mapping = {
        "id": "location_id",
        "country_c": "country",
        "district_c": "district",
    }
    return derive(
        snapshot.table("locations").withColumnsRenamed(column_mapping), branch=branch
    )


@shared_plan
def location_places(snapshot: Snapshot) -> DataFrame:
    """Return each location's country, district, territory (inherited from its sector), branch and managed unit."""
    locations = _load_locations(snapshot)
    sectors = locations.selectExpr(
        "location_id AS sector_c", "territory_c AS territory"
    ).filter("territory IS NOT NULL")
    with_territory = locations.join(sectors, "sector_c", "left")
    return derive(
        with_territory, unit=f"IF({IN_TERRITORY_COUNTRY}, territory, branch)"
    ).selectExpr(*_PLACE_COLUMNS)


@shared_plan
def sales_places(snapshot: Snapshot) -> DataFrame:
    """Return ``location_places`` with the sales branch, falling back to the district so no customer is unassigned."""
    district_has_branch = f"country = {literal(config.DISTRICT_HAS_BRANCH_COUNTRY)}"
    district_branches = (
        _load_locations(snapshot)
        .filter(f"{district_has_branch} AND type_c = 'District'")
        .groupBy("district")
        .agg(*aliased_columns(serving_branch="min(branch)"))
    )
    sales_branch = f"IF({district_has_branch}, coalesce(branch, serving_branch, district), district) AS sales_branch"
    return join_aggregate(
        location_places(snapshot), district_branches, ["district"]
    ).selectExpr(*_PLACE_COLUMNS, sales_branch)
