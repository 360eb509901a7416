"""Ranks, running totals and medians within groups that may be too large for one task.

Reports rank within a country and there are only three countries, so a plain window would sort a third of the data on
one core. Instead, each group is range-partitioned into *bands* that follow the sort order. Running totals are computed
within each band and offset by the total of the preceding bands. The plan is lazy and independent of the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last, expr, xxhash64

from trowel.functions.expressions import aliased_columns, named_struct
from trowel.operators.reshape import derive, union_by_name

Order = Sequence[Column | str]

_SAMPLED_BAND_BITS = 10


@dataclass(frozen=True)
class ValueOrder:
    """Sort order on a ``value`` of any type, with nulls last and any number of ties broken by a non-null id.

    Band boundaries come from a fixed-size, hash-based sample, so bands are balanced regardless of how values and ids
    are distributed. Boundaries do not affect the result, so ``drawn_from`` can supply a similar DataFrame that is
    cheaper to sample.
    """

    value: str
    tie_break: str | None = None
    descending: bool = False
    drawn_from: DataFrame | None = None

    @property
    def order(self) -> str:
        value_order = f"{self.value} {'DESC' if self.descending else 'ASC'} NULLS LAST"
        return f"{value_order}, {self.tie_break}" if self.tie_break else value_order

    @property
    def columns(self) -> list[Column]:
        """The sort order as column expressions for ``orderBy``."""
        return [
            (desc_nulls_last if self.descending else asc_nulls_last)(self.value),
            asc(self.tie_break),
        ]

    def with_band(self, df: DataFrame) -> DataFrame:
        """Add ``_band``, the number of sampled boundaries that sort before each row, using binary search."""
        sort_key = named_struct(value=self.value, tie_break=self.tie_break)
        comparator = f"(one, other) -> {self._follows('one', 'other')} - {self._follows('other', 'one')}"
        source_df = df if self.drawn_from is None else self.drawn_from
        sample_df = source_df.orderBy(xxhash64(*source_df.columns)).limit(
            2**_SAMPLED_BAND_BITS - 1
        )
        boundaries = sample_df.agg(
            expr(f"array_sort(collect_list({sort_key}), {comparator})")
        ).scalar()
        strides = ", ".join(str(2**bit) for bit in reversed(range(_SAMPLED_BAND_BITS)))
        search_step = f"(passed, stride) -> passed + stride * {self._follows(sort_key, 'get(cuts, passed + stride - 1)')}"
        # Reference the boundary array only once so that Spark reads it in place instead of copying it into every row.
        band_expr = f"transform(array(_cuts), cuts -> aggregate(array({strides}), 0, {search_step}))[0] AS _band"
        return df.withColumn("_cuts", boundaries).selectExpr(*df.columns, band_expr)

    def _follows(self, left: str, right: str) -> str:
        """Build a SQL expression that is 1 if the key ``left`` sorts after the non-null key ``right``, otherwise 0."""
        value_is_after = f"{left}.value IS NULL OR {left}.value {'<' if self.descending else '>'} {right}.value"
        is_after = f"IF({left}.value <=> {right}.value, {left}.tie_break > {right}.tie_break, {value_is_after})"
        return f"IF({right} IS NOT NULL AND {is_after}, 1, 0)"


class ScoreOrder(ValueOrder):
    """Sort order on a numeric ``value``. Unique values need no ``tie_break`` and are then banded without sampling."""

    def with_band(self, df: DataFrame) -> DataFrame:
        """Add a log-scale ``_band`` about 1% wide, or use sampled boundaries if there is a ``tie_break``.

        Any number of rows can share a score, so ties must be split across bands.
        """
        if self.tie_break:
            return super().with_band(df)
        score = f"{'-' if self.descending else ''}DOUBLE({self.value})"
        log_bucket = f"BIGINT(signum({score})) * ceil(100 * log1p(1000 * abs({score})))"
        return derive(
            df, _band=named_struct(is_missing=f"{self.value} IS NULL", level=log_bucket)
        )


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: ScoreOrder, weight: str
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and ``group_total``.

    ``order_by`` must leave no ties within a group. All columns of ``df`` are shuffled twice, so it should be narrow.
    Downstream filters on ``group_cols`` are pushed below both shuffles.
    """
    # The rows are already unique. distinct() gives all branches a shared exchange, so the input is computed only once.
    banded_df = order_by.with_band(df.distinct()).selectExpr(
        *df.columns, "_band", f"{weight} AS _weight", "TRUE AS _is_row"
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    band_keys = [*group_cols, "_band"]
    band_totals = derive(
        banded_df.groupBy(*band_keys).agg(*aliased_columns(_sum="sum(_weight)")),
        _before=f"sum(_sum) OVER ({partition_by} ORDER BY _band) - _sum",
        _total=f"sum(_sum) OVER ({partition_by})",
    )
    # Sort each band's totals before its rows. Unlike a join, a union pushes every filter down to both sides.
    window = f"OVER (PARTITION BY {', '.join(band_keys)} ORDER BY _is_row NULLS FIRST, {order_by.order} ROWS UNBOUNDED PRECEDING)"
    total_exprs = {
        "running": f"max(_before) {window} + sum(_weight) {window}",
        "group_total": f"max(_total) {window}",
    }
    return (
        derive(union_by_name(banded_df, band_totals), **total_exprs)
        .filter("_is_row")
        .selectExpr(*df.columns, *total_exprs)
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: ScoreOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    return running_total(df, group_cols, order_by, "1").selectExpr(
        *df.columns, f"running AS {output_col}"
    )


def rank_with_ties(
    df: DataFrame, group_cols: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Return one row per group and score with its rank: 1 plus the number of higher-scoring rows in the group."""
    score_counts = df.groupBy(*group_cols, score_col).agg(
        *aliased_columns(_rows="count(*)")
    )
    cumulative_counts = running_total(
        score_counts, group_cols, ScoreOrder(score_col, descending=True), "_rows"
    )
    return cumulative_counts.selectExpr(
        *group_cols, score_col, f"running - _rows + 1 AS {output_col}"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers in ``output_col``.

    Spark applies the limit in every input task before the shuffle, so each group's task receives only the candidates.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``version_cols``. Nulls compare as smallest."""
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    latest_df = df.groupBy(*keys).agg(
        *aliased_columns(
            _row=f"max_by(struct({value_cols}), struct({', '.join(version_cols)}))"
        )
    )
    return latest_df.select(*keys, "_row.*")


def histogram_median(value: str) -> str:
    """Build a SQL aggregate expression for the exact median of a histogram.

    The histogram must have ``running`` and ``group_total`` computed in ``value`` order, and null values must have no
    weight. For an even count, the result is the mean of the two middle values.
    """
    lower = f"min({value}) FILTER (WHERE 2 * running >= group_total)"
    upper = f"min({value}) FILTER (WHERE 2 * running > group_total)"
    return f"DOUBLE({lower} + {upper}) / 2"
