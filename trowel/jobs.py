"""Job registry. Each job takes ``(spark, data_dir)`` and optional settings, and returns a DataFrame."""

from trowel.plans.agents.cash import (
    agent_cash_daily,
    agent_cash_periods,
    collection_followups,
    pending_collections,
)
from trowel.plans.agents.performance import (
    agent_monthly_branch,
    agent_monthly_territory,
    agent_product_mix,
)
from trowel.plans.agents.staff import (
    agent_headcount,
    agent_tenure,
    idle_agents,
    supervisor_rollup,
)
from trowel.plans.agents.standing import agent_scorecard, agent_standing
from trowel.plans.audits.coverage import source_load, unplaced_rows
from trowel.plans.audits.money import (
    milestone_audit,
    restated_months,
    revenue_reconciliation,
)
from trowel.plans.browsing import list_page, sorted_list_pages
from trowel.plans.capacity.blocks import capacity_blocks, focus_ranking
from trowel.plans.capacity.constraints import capacity_constraints, capacity_diagnosis
from trowel.plans.capacity.deep_dive import planning_deep_dive
from trowel.plans.capacity.focus import capacity_focus, capacity_takeaways
from trowel.plans.capacity.monthly import (
    branch_builds_monthly,
    territory_capacity_monthly,
)
from trowel.plans.capacity.refresh import planning_refresh
from trowel.plans.capacity.sql_calls import sql_scoped_scorecard
from trowel.plans.core.contracts import contract_master, product_classes
from trowel.plans.core.hierarchy import location_directory, place_hierarchy
from trowel.plans.core.payments import cash_lines
from trowel.plans.core.targets import (
    branch_capacity_targets,
    branch_month_targets,
    unit_month_targets,
)
from trowel.plans.deployment import publish_datasets
from trowel.plans.finance.budget import budget_cost_to_serve, country_budget
from trowel.plans.finance.cost_to_serve import (
    branch_cost_grid,
    cost_to_serve_ytd,
    executive_dashboard,
)
from trowel.plans.finance.output import (
    built_area,
    company_kpi_monthly,
    completed_value_daily,
)
from trowel.plans.finance.statements import branch_financials, country_financials
from trowel.plans.journey.board import (
    backlog_cover,
    journey_board,
    stage_aging,
    stage_matrix,
    unit_funnel,
    waiting_for,
    waiting_houses,
)
from trowel.plans.journey.flow import (
    approx_cycle_times,
    gate_crossing_date,
    journey_events,
    journey_position,
)
from trowel.plans.journey.lists import (
    journey_card_list,
    journey_export,
    journey_worklist,
)
from trowel.plans.journey.stages import (
    customer_journey,
    journey_age,
    journey_cleanup,
    journey_stage,
)
from trowel.plans.journey.terms import journey_dates, journey_payment
from trowel.plans.models.predictions import collection_propensity, rework_risk
from trowel.plans.quality.checks import (
    first_pass_quality,
    quality_focus_lists,
    quality_outcomes,
    quality_scorecard,
    quality_visits,
    spot_check_agreement,
)
from trowel.plans.quality.tasks import open_qa_tasks, qa_task_list
from trowel.plans.scorecard.card import period_scorecard
from trowel.plans.scorecard.events import scorecard_drilldown, week_end_stocks
from trowel.plans.scorecard.facts import weekly_facts
from trowel.plans.scorecard.figures import (
    scorecard_flows,
    scorecard_people,
    scorecard_targets,
    staffing_shortfall,
)
from trowel.plans.scorecard.grid import period_spine
from trowel.plans.scorecard.meetings import meeting_focus_lists, trend_series
from trowel.plans.scorecard.ranks import scorecard_ranks
from trowel.plans.scorecard.refresh import scorecard_refresh
from trowel.plans.scorecard.workbook import meeting_build_trends, meeting_workbook
from trowel.plans.workers.overlap import approx_mason_headcount, shared_mason_pools
from trowel.plans.workers.pay import timesheet_approval_rate, worker_earnings_monthly
from trowel.plans.workers.roster import (
    worker_form_guide,
    worker_quality,
    worker_roster,
    worker_work_in_hand,
)
from trowel.plans.workers.weekly import productivity_bands, worker_daily, worker_weekly
from trowel.streaming.contracts import (
    refresh_agent_cash,
    refresh_completed_value,
    sync_contract_changes,
)
from trowel.streaming.journey import refresh_customer_journey
from trowel.streaming.sync import refresh_from_all_feeds
from trowel.streaming.totals import (
    stream_first_pass_quality,
    stream_unit_cash,
    stream_worker_pay,
)

__all__ = [
    "agent_cash_daily",
    "agent_cash_periods",
    "agent_headcount",
    "agent_monthly_branch",
    "agent_monthly_territory",
    "agent_product_mix",
    "agent_scorecard",
    "agent_standing",
    "agent_tenure",
    "approx_cycle_times",
    "approx_mason_headcount",
    "backlog_cover",
    "branch_builds_monthly",
    "branch_capacity_targets",
    "branch_cost_grid",
    "branch_financials",
    "branch_month_targets",
    "budget_cost_to_serve",
    "built_area",
    "capacity_blocks",
    "capacity_constraints",
    "capacity_diagnosis",
    "capacity_focus",
    "capacity_takeaways",
    "cash_lines",
    "collection_followups",
    "collection_propensity",
    "company_kpi_monthly",
    "completed_value_daily",
    "contract_master",
    "cost_to_serve_ytd",
    "country_budget",
    "country_financials",
    "customer_journey",
    "executive_dashboard",
    "first_pass_quality",
    "focus_ranking",
    "gate_crossing_date",
    "idle_agents",
    "journey_age",
    "journey_board",
    "journey_card_list",
    "journey_cleanup",
    "journey_dates",
    "journey_events",
    "journey_export",
    "journey_payment",
    "journey_position",
    "journey_stage",
    "journey_worklist",
    "list_page",
    "location_directory",
    "meeting_build_trends",
    "meeting_focus_lists",
    "meeting_workbook",
    "milestone_audit",
    "open_qa_tasks",
    "pending_collections",
    "period_scorecard",
    "period_spine",
    "place_hierarchy",
    "planning_deep_dive",
    "planning_refresh",
    "product_classes",
    "productivity_bands",
    "publish_datasets",
    "qa_task_list",
    "quality_focus_lists",
    "quality_outcomes",
    "quality_scorecard",
    "quality_visits",
    "refresh_agent_cash",
    "refresh_completed_value",
    "refresh_customer_journey",
    "refresh_from_all_feeds",
    "restated_months",
    "revenue_reconciliation",
    "rework_risk",
    "scorecard_drilldown",
    "scorecard_flows",
    "scorecard_people",
    "scorecard_ranks",
    "scorecard_refresh",
    "scorecard_targets",
    "shared_mason_pools",
    "sorted_list_pages",
    "source_load",
    "spot_check_agreement",
    "sql_scoped_scorecard",
    "staffing_shortfall",
    "stage_aging",
    "stage_matrix",
    "stream_first_pass_quality",
    "stream_unit_cash",
    "stream_worker_pay",
    "supervisor_rollup",
    "sync_contract_changes",
    "territory_capacity_monthly",
    "timesheet_approval_rate",
    "trend_series",
    "unit_funnel",
    "unit_month_targets",
    "unplaced_rows",
    "waiting_for",
    "waiting_houses",
    "week_end_stocks",
    "weekly_facts",
    "worker_daily",
    "worker_earnings_monthly",
    "worker_form_guide",
    "worker_quality",
    "worker_roster",
    "worker_weekly",
    "worker_work_in_hand",
]
