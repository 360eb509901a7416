"""Window functions over dense time series.

Each window partition is one key's series, so its size depends on the date range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from trowel.operators.reshape import derive


def series_window_sql(keys: Sequence[str], time_col: str, frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys`` and ordered by ``time_col``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {time_col} {frame})"


def block_sums(
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, str],
    size: int,
    back: int = 0,
) -> dict[str, str]:
    """Build a rolling sum over ``size`` time steps for each ``{name: measure}``, lagged by ``back`` whole windows.

    Rows at the same time step get the same sums, so rows with no measures of their own can still read the totals.
    """
    frame = (
        f"RANGE BETWEEN {(back + 1) * size - 1} PRECEDING AND {back * size} PRECEDING"
    )
    return {
        name: f"sum({measure}) {series_window_sql(keys, time_col, frame)}"
        for name, measure in measures.items()
    }


def with_streak(
    df: DataFrame, keys: Sequence[str], time_col: str, condition: str, output_col: str
) -> DataFrame:
    """Add the number of consecutive time steps, ending at each row, that satisfy ``condition`` (0 if the row does not)."""
    window = series_window_sql(keys, time_col)
    last_reset = f"coalesce(max(IF({condition}, NULL, {time_col})) {window}, min({time_col}) {window} - 1)"
    return derive(df, **{output_col: f"{time_col} - {last_reset}"})
