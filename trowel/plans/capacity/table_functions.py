"""The four capacity datasets as SQL table functions that can be filtered and joined::

    SELECT mason_name, earnings
    FROM worker_weekly('district', 'Hills', DATE '2026-09-14')
    WHERE NOT is_productive

Spark inlines constant arguments into the function body. For the two worker datasets, this prunes the scans just as in
the equivalent jobs. The scorecard and planning functions read the facts for all months, then filter to the requested
ones before aggregating by period.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from trowel import config
from trowel.functions.calendar import month_of
from trowel.functions.expressions import literal
from trowel.periods import month_start, months_between
from trowel.plans.capacity.constraints import planning_grid
from trowel.plans.capacity.focus import build_planning_page
from trowel.plans.core.hierarchy import scope_condition
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import FactSource, live_facts
from trowel.plans.scorecard.grid import Grid
from trowel.plans.scorecard.windows import scorecard_template
from trowel.plans.workers.roster import WeekSelection, build_roster_template
from trowel.plans.workers.weekly import sheet_template
from trowel.sources.snapshot import Snapshot
from trowel.sources.templates import QueryTemplate

_PLACE_PARAMETERS = {"level": "STRING", "name": "STRING"}
PARAMETERS = {
    "period_scorecard": {"country": "STRING", "month": "DATE", "first_month": "DATE"},
    "capacity_focus": {"country": "STRING", "month": "DATE"},
    "worker_roster": {
        "country": "STRING",
        **_PLACE_PARAMETERS,
        "start_day": "DATE",
        "end_day": "DATE",
        "week_set": "STRING",
    },
    "worker_weekly": {**_PLACE_PARAMETERS, "last_week_end": "DATE"},
}


def register_table_functions(
    snapshot: Snapshot,
    source: FactSource = live_facts,
    since: date = config.RECORDS_SINCE,
    names: Iterable[str] = tuple(PARAMETERS),
) -> None:
    """Register the table functions in ``names``, with their ``PARAMETERS``, in the snapshot's session.

    Each returns all columns of the job with the same name. Arguments may be named, null or omitted: a null place
    selects all places, and a null date selects the last 18 months (quarter to date for the roster). The scorecard and
    planning functions are computed from the facts in ``source`` and support any month from ``since`` onwards.
    """
    history_start = month_start(since, -config.CHOSEN_HISTORY_MONTHS)
    template_builders = {
        "period_scorecard": partial(
            scorecard_template, snapshot, source, history_start
        ),
        "capacity_focus": partial(
            _planning_template, snapshot, source, month_start(since)
        ),
        "worker_roster": partial(_roster_template, snapshot),
        "worker_weekly": partial(sheet_template, snapshot),
    }
    for name in names:
        template_builders[name](
            *(f"{name}.{parameter}" for parameter in PARAMETERS[name])
        ).declare(name, PARAMETERS[name])


def _roster_template(
    snapshot: Snapshot, country: str, level: str, name: str, *period: str
) -> QueryTemplate:
    return build_roster_template(
        snapshot,
        country,
        level,
        name,
        WeekSelection.of_parameters(snapshot.today, *period),
    )


def _planning_template(
    snapshot: Snapshot, source: FactSource, since: date, country: str, month: str
) -> QueryTemplate:
    """Build the query template for ``capacity_focus``.

    Blocks and streaks depend on where a page's history starts, so a single view holds each month's page as a separate
    ``span``. Every step keeps spans separate, which lets Spark push the span filter down to the facts.
    """
    months = months_between(
        since, month_start(snapshot.today, config.CHOSEN_HISTORY_MONTHS)
    )
    spans = tuple(
        planning_grid(snapshot, None, span_month) for span_month in (None, *months)
    )
    full_grid = Grid.of_window(
        snapshot, first_month=min(span.first_month for span in spans)
    )
    facts = source(
        full_grid.keeping(lambda period: not period.is_quarter), PLANNING_RULES
    )
    query = f"""
        SELECT * EXCEPT (span)
        FROM {{spans}}
        WHERE {scope_condition(country=country)}
            AND span = CASE
                WHEN {month} IS NULL THEN 0
                WHEN {month} < {literal(since)} THEN raise_error('capacity_focus starts with {since:%Y-%m}')
                ELSE 1 + INT(months_between({month_of(month)}, {literal(since)}))
            END
    """
    return QueryTemplate(
        snapshot,
        query,
        {"spans": lambda _: build_planning_page(replace(facts, spans=spans))},
    )
