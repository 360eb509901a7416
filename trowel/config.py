"""Shared business rules. All thresholds, payment gates, ratios and location names are defined here."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Default as-of date for all jobs. Business dates are never derived from the system clock.
SNAPSHOT_DAY = date(2026, 9, 17)
# The last day covered by the contract change feed, which runs ahead of the snapshot.
FEED_DAY = date(2026, 9, 30)
# First budget year whose branch plans define the managed branches and their targets. Later years apply once they start.
PLAN_YEAR = 2026


@dataclass(frozen=True)
class Country:
    """Country-specific business settings."""

    name: str
    currency: str
    weekly_bar: (
        int  # minimum weekly pay for a mason to count as productive, in local currency
    )
    establishment: int  # target sales officer headcount per unit


COUNTRIES = (
    Country("Rwanda", "RWF", weekly_bar=25_000, establishment=5),
    Country("Uganda", "UGX", weekly_bar=62_500, establishment=9),
    Country("Kenya", "KES", weekly_bar=2_500, establishment=7),
)
COUNTRY_NAMES = tuple(country.name for country in COUNTRIES)

# Rwanda is managed by territory, with territories grouped by district and manager. The others are managed by branch.
TERRITORY_COUNTRY = "Rwanda"
BRANCH_COUNTRIES = ("Uganda", "Kenya")
# Fallback for locations without a branch: in Kenya the district is the branch; in Uganda it maps to one branch.
DISTRICT_IS_BRANCH_COUNTRY = "Kenya"
DISTRICT_HAS_BRANCH_COUNTRY = "Uganda"

# Maps the most common region among a manager's territories to the manager's region. Ties go to the first entry.
REGIONS = {"East Rwanda": "East and North", "South Rwanda": "South and West"}


@dataclass(frozen=True)
class Reallocation:
    """Rule that sums the targets of ``donors`` and redistributes them by ``shares``, effective from month ``since``."""

    since: date
    donors: tuple[str, ...]
    shares: dict[str, float]


TARGET_REALLOCATION = Reallocation(
    since=date(2026, 9, 1),
    donors=("Velmora A", "Velmora B"),
    shares={"Velmora A": 0.25, "Velmora B": 0.5, "Velmora C": 0.25},
)

# Products. Classes are evaluated in order and match on a keyword substring or an exact legacy name.
PRODUCT_CLASSES = (
    ("Repair", "repair", ("Rescreed", "Masking", "Recompacting", "Premium Redo")),
    ("Paint", "paint", ()),
    ("Plaster", "plaster", ()),
    ("Floor", "floor", ("Cluster", "Franchise", "Loan contract", "Pro Bono")),
    ("House", "house", ()),
)
SCORED_PRODUCTS = ("Floor", "Plaster")  # products with area targets
RETAIL_PRODUCTS = (
    "Floor",
    "Plaster",
    "Paint",
)  # products that count towards sales officer performance
WALL_PRODUCTS = ("Plaster", "Paint")
NON_FLOOR_WEIGHT = 0.333  # converts non-floor area to floor-equivalent square metres

# Contracts.
LOST_STAGE = "Closed Lost"
NOT_OPEN_STAGES = (LOST_STAGE, "Houses meet criteria")
RECORDS_SINCE = date(
    2024, 1, 1
)  # older contracts are excluded from the master table and the customer journey
DEMO_TYPES = ("Demonstration", "Demonstrations Floor")
LOAN_TYPE = "Loan Contract"
DONATION_KEYWORD = "donatediscount"
FREE_KEYWORDS = (DONATION_KEYWORD, "donate discount")

# Fraction of the price that must be paid before building starts.
FLOOR_PAYMENT_THRESHOLD = 0.5
PLASTER_PAYMENT_THRESHOLD = 0.75  # outside Rwanda
FULL_PAYMENT_THRESHOLD = 1

# Targets and capacity.
SALES_UPLIFT = 1.3  # sales target per unit of build target
BUILDS_PER_MASON = 4  # monthly standard in the branch countries
WEEKLY_BUILDS_PER_MASON = 1  # per-mason target used in the planning deep dive
WEEKS_PER_MONTH = 4.33
ONSITE_DAYS = 90  # how long the mason on a buildable job counts as on site
BACKLOG_DAYS = 365  # how long a paid, unbuilt job stays in the backlog
DEFAULT_HISTORY_MONTHS = 18  # lookback window when no month is selected
CHOSEN_HISTORY_MONTHS = 6  # lookback window before a selected month

# Capacity planning.
BLOCK_WEEKS = 4
FOCUS_SIZE = 4
ALERT_SHARE = 0.8  # alert when a block falls to this fraction of the previous block
BALANCED_BAND = (0.85, 1.15)  # built-to-collected ratio
NEGLIGIBLE_THRESHOLD = 0.1  # fraction of the area target
MEETING_LIST_SIZE = 5
TREND_WEEKS = 5

# Masons.
FORM_WEEKS = 5
WEEKLY_LOOKBACK_DAYS = 45  # always covers five weeks
SKILL_DAYS = 90
SKILL_SCAN_DAYS = 270  # lookback window used to identify the first check
NEARLY_PRODUCTIVE_THRESHOLD = 0.8
POOL_MIN_LINES = 3  # minimum work lines for a mason to count in a unit's pool

# Sales officers.
SALES_POSITIONS = ("Customer Sales Officer", "Sales Agent", "Sales Rep")
NEW_HIRE_MONTHS = 2
AGENT_CASH_SINCE = date(2026, 1, 1)
PERFORMANCE_TIER_MONTHS = 6
PERFORMANCE_TIERS = (
    (1.2, "Top performer"),
    (1.0, "Above average"),
    (0.8, "Below average"),
)
LOWEST_PERFORMANCE_TIER = "Needs support"

# Customer journey.
CURRENT_COHORT_SINCE = date(
    2026, 1, 1
)  # contracts signed earlier are handled as a backlog campaign
BUILD_RATE_MONTHS = 3

# Quality.
BUILD_STEPS = {
    "compaction": "Compaction",
    "screed": "Screed",
    "prior_paint": "Prior Paint",
}
PLASTER_FORMS = (
    "Prior Paint Evaluation",
    "Mud plaster evaluation",
    "Final plaster evaluation",
)
QA_ROLE_KEYWORDS = ("quality", "qa", "auditor")
RESEARCH_ROLE_KEYWORD = "r&d"
LEAD_ROLE = "Territory Lead"
FAILED_RESULTS = ("Failed", "Redo", "Repair minor issues")
NOT_READY_DECISION = "Not Ready for Evaluation"
OPEN_TASK_STATUSES = ("Not Started", "In Progress")
FIRST_CHECK_LOOKBACK_MONTHS = 6
PASS_TARGETS = {
    date(2026, 7, 1): 0.9,
    date(2026, 10, 1): 0.95,
}  # keyed by quarter start date

# Finance: maps each profit and loss line to its ledger group.
LEDGER_GROUPS = {
    "revenue": "Income",
    "cogs": "Cost of Goods Sold",
    "district_expense": "District Overheads",
    "country_expense": "Country Overheads",
    "global_expense": "Global Overheads",
    "other_income": "Other Income",
}
BRANCH_BUDGET_METRICS = ("revenue", "cogs", "district_expense", "sqme")
COUNTRY_BUDGET_METRICS = (*BRANCH_BUDGET_METRICS, "country_expense")
