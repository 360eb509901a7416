"""Logistic regression for binary outcomes, with target-encoded staff and location features.

The cardinality of sellers, masons and units grows with the business, so they cannot each have a coefficient. They are
*target encoded* instead, as the smoothed difference between their historical outcome rate and the base rate. The
encoding statistics are stored and joined as a lookup table, so the regression has a small, fixed number of coefficients.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from trowel.functions.expressions import literal, aliased_columns
from trowel.operators.reshape import derive, explode_variants, union_by_name
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.editions import VersionedOutput
from trowel.sources.store import publish_view

log = logging.getLogger(__name__)

_NUM_COEFFICIENTS = 256
_TRACK_RECORD_SCALE = (
    5  # approximate conversion from a rate difference to a log-odds difference
)
_PROBABILITY_DECIMALS = 6


@dataclass(frozen=True)
class RiskModel:
    """A binary classifier defined by its label column (``outcome``) and feature columns. Other columns are ignored."""

    name: str
    outcome: str
    numbers: tuple[str, ...]  # numeric features: doubles of roughly unit scale
    categories: tuple[str, ...]  # low-cardinality string features
    tracked: dict[
        str, int
    ]  # ID and location columns to target encode, mapped to their smoothing pseudo-counts
    penalty: float  # L2 regularisation strength; divided by the training row count, so it weakens as data grows

    def fit(self, train_df: DataFrame, model_dir: str) -> float:
        """Fit the target encodings and regression, save them to ``model_dir``, and return the positive label rate."""
        labelled_df = derive(train_df, label=f"DOUBLE({self.outcome})")
        row_count, base_rate = labelled_df.agg(
            *aliased_columns(count="count(*)", base_rate="coalesce(avg(label), 0.5)")
        ).first()
        labelled_df = derive(labelled_df, surprise=f"label - {base_rate!r}D")
        (
            explode_variants(
                labelled_df,
                ["surprise"],
                [
                    {"factor": literal(factor), "holder": factor}
                    for factor in self.tracked
                ],
            )
            .groupBy("factor", "holder")
            .agg(*aliased_columns(cases="count(*)", surprises="sum(surprise)"))
            .write.parquet(f"{model_dir}/track_records")
        )
        # Add one featureless row per class so the fit is defined even for an empty or single-class training set.
        dummy_df = train_df.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
        encoded_df = union_by_name(
            self._with_track_records(labelled_df, model_dir, leave_own_out=True),
            dummy_df,
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=self.penalty / (row_count + 2), tol=1e-6
        )
        estimator.fit(
            checkpoint_df(self._with_features(encoded_df).select("label", "features"))
        ).save(f"{model_dir}/regression")
        return base_rate

    def score(self, examples_df: DataFrame, model_dir: str) -> DataFrame:
        """Add a ``probability`` column strictly between 0 and 1, using the model saved in ``model_dir``."""
        model = GeneralizedLinearRegressionModel.load(f"{model_dir}/regression")
        scored_df = model.transform(
            self._with_features(self._with_track_records(examples_df, model_dir))
        )
        epsilon = f"1E-{_PROBABILITY_DECIMALS}"
        probability = f"least(greatest(round(prediction, {_PROBABILITY_DECIMALS}), {epsilon}), 1 - {epsilon})"
        return scored_df.select(
            *examples_df.columns, *aliased_columns(probability=probability)
        )

    def fit_and_score(
        self,
        examples_df: DataFrame,
        train_filter: str,
        score_filter: str,
        store_dir: str | None,
    ) -> DataFrame:
        """Train on rows matching ``train_filter``, then score rows matching ``score_filter`` with the saved model.

        The mean squared errors of the model and of a baseline that always predicts the training base rate are logged
        and published as the ``<name>_error`` view.
        """
        spark = examples_df.sparkSession
        required_cols = [
            "contract_id",
            self.outcome,
            *self.numbers,
            *self.categories,
            *self.tracked,
        ]
        examples_df = checkpoint_df(
            examples_df.select(
                *required_cols,
                *aliased_columns(is_learned=train_filter, is_scored=score_filter),
            )
        )
        model_store = VersionedOutput(
            spark, resolve_job_dir(spark, store_dir, self.name)
        )
        with model_store.replacement() as model_dir:
            base_rate = self.fit(examples_df.filter("is_learned"), model_dir)
        scored_df = self.score(examples_df.filter("is_scored"), model_store.current())
        predictions_df = scored_df.select("contract_id", self.outcome, "probability")

        metrics_df = predictions_df.agg(
            *aliased_columns(
                outcomes=f"count({self.outcome})",
                model_error=f"avg(pow(probability - DOUBLE({self.outcome}), 2))",
                baseline_error=f"avg(pow({base_rate!r}D - DOUBLE({self.outcome}), 2))",
            )
        )
        log.info(
            "%s on %d outcomes: error %s, baseline %s",
            self.name,
            *publish_view(metrics_df, f"{self.name}_error").first(),
        )
        return predictions_df

    def _with_track_records(
        self, examples_df: DataFrame, model_dir: str, leave_own_out: bool = False
    ) -> DataFrame:
        """Add the target encoding ``<factor>_record`` for each ``tracked`` column; null for unseen or missing values.

        Training rows must use leave-one-out encoding (``leave_own_out``) to avoid target leakage.
        """
        schema = "factor string, holder string, cases bigint, surprises double"
        stats_df = examples_df.sparkSession.read.schema(schema).parquet(
            f"{model_dir}/track_records"
        )
        residual_sum, sample_count = (
            ("surprises - surprise", "cases - 1")
            if leave_own_out
            else ("surprises", "cases")
        )
        for factor, pseudo_count in self.tracked.items():
            lookup_df = (
                stats_df.filter(f"factor = {literal(factor)}")
                .drop("factor")
                .withColumnRenamed("holder", factor)
            )
            examples_df = examples_df.join(lookup_df, factor, "left").selectExpr(
                "* EXCEPT (cases, surprises)",
                f"{_TRACK_RECORD_SCALE} * ({residual_sum}) / ({sample_count} + {pseudo_count}) AS {factor}_record",
            )
        return examples_df

    def _with_features(self, examples_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector using feature hashing.

        Hashing needs no vocabulary and skips nulls, so rows with unseen or missing values still get a vector.
        """
        input_cols = [
            *self.numbers,
            *self.categories,
            *(f"{factor}_record" for factor in self.tracked),
        ]
        return FeatureHasher(
            numFeatures=_NUM_COEFFICIENTS, inputCols=input_cols, outputCol="features"
        ).transform(examples_df)
