"""Distinct seller and mason counts for every place and period.

Headcounts are non-additive: a person active in two units or two weeks counts once. Exploding each person to every
period before a shuffle would multiply the data by nine. Instead, activity is packed into one row per person, place and
quarter, with a twelve-week bitmask per activity that is then tested against each period's bitmask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.countries import WEEKLY_BAR
from trowel.functions.expressions import aliased_columns
from trowel.functions.numbers import to_decimal
from trowel.operators.reshape import derive
from trowel.periods import WEEKS_IN_QUARTER
from trowel.plans.core.hierarchy import PLACE_KEYS, explode_to_places
from trowel.plans.scorecard.facts import WeeklyFacts
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS

_ACTIVITIES = {
    "selling": "selling",
    "built": "built",
    "onsite": "onsite",
    "worked": "work_lines > 0",
    "paid": "pay_lines > 0",
    # Unit-level rows add no headcount, but ensure the unit's places have a row in periods with no activity.
    "nobody": "person IS NULL",
}

_WORKED = "(worked & all_weeks) != 0"
_PAID = "(paid & all_weeks) != 0"
_ON_SITE = "(onsite & final_week) != 0"

HEADCOUNT_AGGREGATES = {
    "csos_active": "count_if((selling & all_weeks) != 0)",
    "masons_built": "count_if((built & all_weeks) != 0)",
    "masons_on_timesheet": f"count_if({_WORKED})",
    "masons_paid": f"count_if({_PAID})",
    "mason_earnings": "sum(earnings)",
    "masons_productive": f"count_if(earnings >= {WEEKLY_BAR} * wednesdays)",
    "masons_onsite": f"count_if({_ON_SITE})",
    "masons_assigned": f"count_if({_ON_SITE} AND NOT {_WORKED})",
    "masons_total": f"count_if({_ON_SITE} OR {_WORKED})",
}


def compute_headcounts(facts: WeeklyFacts) -> DataFrame:
    """Compute ``HEADCOUNT_AGGREGATES`` for every place and period."""
    week_offsets = range(WEEKS_IN_QUARTER)
    activity_masks = {
        name: f"bit_or(IF({condition}, shiftleft(1, slot), 0))"
        for name, condition in _ACTIVITIES.items()
    }
    weekly_pay = {
        f"pay_{offset}": to_decimal(sum_where_or_zero("pay", f"slot = {offset}"))
        for offset in week_offsets
    }
    person_quarters_df = (
        derive(
            explode_to_places(facts.of("person", "unit")),
            slot=f"week % {WEEKS_IN_QUARTER}",
        )
        .groupBy(
            *facts.keys,
            *PLACE_KEYS,
            "person",
            *aliased_columns(quarter=f"week div {WEEKS_IN_QUARTER}"),
        )
        .agg(*aliased_columns(**activity_masks, **weekly_pay))
    )

    active_df = facts.grid.over_quarter_periods(person_quarters_df).filter(
        f"(({' | '.join(activity_masks)}) & all_weeks) != 0"
    )
    period_pay = " + ".join(
        f"IF((all_weeks & {1 << offset}) != 0, pay_{offset}, 0)"
        for offset in week_offsets
    )
    earnings_df = derive(active_df, earnings=f"IF({_PAID}, {period_pay}, NULL)")
    return earnings_df.groupBy(*facts.keys, *PLACE_PERIOD_KEYS).agg(
        *aliased_columns(**HEADCOUNT_AGGREGATES)
    )
