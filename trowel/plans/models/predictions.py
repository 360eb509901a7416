"""Collection propensity and rework risk predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.expressions import literal, aliased_columns, only_if
from trowel.functions.numbers import safe_divide
from trowel.functions.products import IS_RETAIL
from trowel.operators.reshape import derive
from trowel.periods import month_start, year_start
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.inspections import (
    first_checks_lookback_start,
    first_pass_verdicts,
)
from trowel.plans.core.payments import contract_payments
from trowel.plans.models.risk_model import RiskModel
from trowel.sources.snapshot import Snapshot

PAYMENT_HORIZON_DAYS = 60
_REFERENCE_AREA = 30

# A site's target encoding is largely redundant with those of its staff, so it needs much stronger smoothing.
COLLECTION_MODEL = RiskModel(
    name="collection_propensity",
    outcome="outcome",
    numbers=("relative_size", "has_deposit", "deposit_share"),
    categories=("product", "contract_type"),
    tracked={"cso_id": 10, "site": 100},
    penalty=10,
)
REWORK_MODEL = RiskModel(
    name="rework_risk",
    outcome="failed",
    numbers=("relative_size",),
    categories=("product",),
    tracked={"mason_id": 10, "site": 100},
    penalty=100,
)


def _build_master_contract_features(snapshot: Snapshot) -> DataFrame:
    return derive(
        placed_contracts(snapshot).filter("is_master"),
        relative_size=only_if("area > 0", f"ln(DOUBLE(area) / {_REFERENCE_AREA})"),
        site="concat(country, '/', unit)",
    )


def collection_propensity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Predict the probability that each recent contract reaches its payment threshold within 60 days.

    Features are as of the signing date. Contracts signed in the current month and the previous four are scored. The
    training window ends two months before the scoring window starts, so every training label was known by then.
    ``outcome`` is null until 60 days after signing.
    """
    snapshot = Snapshot(spark, data_dir, today)
    payments_df = contract_payments(snapshot).withColumnRenamed("paid_on", "signed")
    daily_payments_df = payments_df.groupBy("contract_id", "signed").agg(
        *aliased_columns(paid="sum(amount)")
    )
    contracts_df = _build_master_contract_features(snapshot).filter(
        f"{IS_RETAIL} AND value > 0 AND signed <= {literal(today)}"
    )
    paid_within_horizon = (
        f"(datediff(collected, signed) <= {PAYMENT_HORIZON_DAYS}) <=> TRUE"
    )
    examples_df = derive(
        contracts_df.join(daily_payments_df, ["contract_id", "signed"], "left"),
        outcome=only_if(
            f"signed <= {literal(today - timedelta(PAYMENT_HORIZON_DAYS))}",
            paid_within_horizon,
        ),
        has_deposit="DOUBLE(paid > 0)",
        deposit_share=f"least(greatest({safe_divide('paid', 'value')}, 0), 1)",
    )
    train_filter = f"signed < {literal(month_start(today, -6))}"
    score_filter = f"signed >= {literal(month_start(today, -4))}"
    return COLLECTION_MODEL.fit_and_score(
        examples_df, train_filter, score_filter, store_dir
    )


def rework_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Predict the probability that each recent build fails a first quality check, from mason, site, product and size.

    Builds first checked in the current month and the previous three are scored. Earlier builds form the training set.
    """
    snapshot = Snapshot(spark, data_dir, today)
    verdicts_df = first_pass_verdicts(
        snapshot, first_checks_lookback_start(year_start(today)), today
    )
    examples_df = derive(
        _build_master_contract_features(snapshot).join(verdicts_df, "contract_id"),
        failed="NOT qa_passed",
    )
    cutoff = literal(month_start(today, -3))
    return REWORK_MODEL.fit_and_score(
        examples_df, f"qa_date < {cutoff}", f"qa_date >= {cutoff}", store_dir
    )
