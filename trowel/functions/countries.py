"""Per-country rules as expressions over a ``country`` column. Values are inlined as literals to avoid a join."""

from trowel import config
from trowel.functions.expressions import literal, map_lookup, is_in

IN_OPERATING_COUNTRY = is_in("country", config.COUNTRY_NAMES)
IN_TERRITORY_COUNTRY = f"country = {literal(config.TERRITORY_COUNTRY)}"
IN_BRANCH_COUNTRY = is_in("country", config.BRANCH_COUNTRIES)

CURRENCY = map_lookup(
    "country", {country.name: country.currency for country in config.COUNTRIES}
)
WEEKLY_BAR = map_lookup(
    "country", {country.name: country.weekly_bar for country in config.COUNTRIES}
)
ESTABLISHMENT = map_lookup(
    "country", {country.name: country.establishment for country in config.COUNTRIES}
)
