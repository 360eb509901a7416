"""The hierarchy of managed units and their parent places."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import latest_value
from trowel.functions.countries import IN_TERRITORY_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, only_if
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import cast_report_types, explode_variants, union_by_name
from trowel.plans.core.places import sales_places
from trowel.plans.core.targets import (
    get_branch_budget_entries,
    territory_sheets,
    map_to_recipient_units,
)
from trowel.sources.snapshot import Snapshot, shared_plan

UNIT_KEYS = ["country", "unit"]
PLACE_KEYS = ["country", "level", "name"]
# For SQL queries. Null-safe join keys give each side its own shuffle, so AQE can split a skewed unit's partition.
UNIT_JOIN_CONDITION = "own.country <=> place.country AND own.unit <=> place.unit"

# The hierarchy levels a unit rolls up to. Branches have no district or manager, so they have no row at those levels.
UNIT_PLACE = {
    "level": f"IF({IN_TERRITORY_COUNTRY}, 'territory', 'branch')",
    "name": "unit",
}
DISTRICT_PLACE = {"level": "'district'", "name": "district"}
MANAGER_PLACE = {"level": "'manager'", "name": "manager"}
COUNTRY_PLACE = {"level": "'country'", "name": only_if("unit IS NOT NULL", "country")}
PARENT_PLACES = (DISTRICT_PLACE, MANAGER_PLACE, COUNTRY_PLACE)
ALL_PLACES = (UNIT_PLACE, *PARENT_PLACES)

Places = Sequence[Mapping[str, str]]


@shared_plan
def known_units(snapshot: Snapshot) -> DataFrame:
    """Return every unit that has had a target. A territory's latest district and manager apply to its full history."""

    def latest_or_default(column: str, default: str) -> str:
        return only_if(
            IN_TERRITORY_COUNTRY,
            f"coalesce(max(struct(month, {column})).{column}, {literal(default)})",
        )

    territories = map_to_recipient_units(
        territory_sheets(snapshot), config.TARGET_REALLOCATION
    )
    branches = (
        get_branch_budget_entries(snapshot)
        .filter("metric = 'builds'")
        .selectExpr("country", "branch AS unit")
    )
    return (
        union_by_name(territories, branches)
        .groupBy(*UNIT_KEYS)
        .agg(
            *aliased_columns(
                district=latest_or_default("district", "Unknown"),
                manager=latest_or_default("manager", "Unassigned"),
            )
        )
    )


@shared_plan
def units_with_region(snapshot: Snapshot) -> DataFrame:
    """Return ``known_units`` with each manager's region: the most common one among that manager's territories."""
    units = known_units(snapshot)
    territory_regions = (
        territory_sheets(snapshot)
        .groupBy(*UNIT_KEYS)
        .agg(*aliased_columns(vote=latest_value("region", "target_date")))
    )
    (first_key, first_region), (second_key, second_region) = config.REGIONS.items()
    is_first_region = f"count_if(vote = {literal(first_key)}) >= count_if(vote = {literal(second_key)})"
    manager_regions = (
        units.join(territory_regions, UNIT_KEYS, "left")
        .groupBy("manager")
        .agg(
            *aliased_columns(
                region=f"IF({is_first_region}, {literal(first_region)}, {literal(second_region)})"
            )
        )
    )
    return join_aggregate(units, manager_regions, ["manager"])


def explode_to_places(df: DataFrame, places: Places = ALL_PLACES) -> DataFrame:
    """Explode rows with a unit, district and manager into one row per place (``level``, ``name``) they roll up to."""
    return explode_variants(df, ["*"], places).filter("name IS NOT NULL")


def filter_by_scope(df: DataFrame, **filters: str | int | None) -> DataFrame:
    """Filter to rows whose columns equal the given values. ``None`` matches any value."""
    conditions = [
        f"{column} = {literal(value)}"
        for column, value in filters.items()
        if value is not None
    ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def scope_condition(**filters: str) -> str:
    """Return the ``filter_by_scope`` predicate for values given as SQL expressions. Null matches any value."""
    return " AND ".join(
        f"({value} IS NULL OR {column} = {value})" for column, value in filters.items()
    )


@dataclass(frozen=True)
class Scope:
    """A report's location filter. Fields set to ``None`` are not filtered on."""

    country: str | None = None
    branch: str | None = None
    territory: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows in this scope. A territory filter implies the one country that is managed by territory."""
        scoped_df = filter_by_scope(df, **asdict(self))
        return (
            scoped_df
            if self.territory is None
            else scoped_df.filter(IN_TERRITORY_COUNTRY)
        )

    def spread(self, df: DataFrame, **extra_levels: str) -> DataFrame:
        """Explode rows to each ``level`` and ``name`` they roll up to, excluding levels above this scope."""
        level_columns = (
            {"country": "country"}
            if self.branch is None and self.territory is None
            else {}
        )
        level_columns |= {"branch": "branch"} if self.territory is None else {}
        places = [
            {"level": literal(level), "name": name}
            for level, name in (level_columns | extra_levels).items()
        ]
        places.append(
            {"level": only_if(IN_TERRITORY_COUNTRY, "'territory'"), "name": "territory"}
        )
        return explode_variants(df, ["*"], places).filter("level IS NOT NULL")


def place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each managed unit to every place that contains it, with the place's unit count and the unit's region.

    A territory's latest district and manager apply to its full history, so that a reorganisation does not break its
    trends.
    """
    snapshot = Snapshot(spark, data_dir)
    unit_counts = (
        explode_to_places(known_units(snapshot))
        .groupBy(*PLACE_KEYS)
        .agg(*aliased_columns(n_units="count(*)"))
    )
    members = join_aggregate(
        explode_to_places(units_with_region(snapshot)), unit_counts, PLACE_KEYS
    )
    return cast_report_types(members, [*PLACE_KEYS, "unit", "n_units", "region"])


def location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's reporting unit and whether that unit is managed, to help correct location mappings."""
    snapshot = Snapshot(spark, data_dir)
    managed_units = known_units(snapshot).selectExpr(*UNIT_KEYS, "TRUE AS is_known")
    directory = join_aggregate(sales_places(snapshot), managed_units, UNIT_KEYS)
    return directory.selectExpr(
        "* EXCEPT (is_known)", "is_known <=> TRUE AS is_managed"
    )
