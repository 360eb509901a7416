"""Stable pagination of large sorted result sets.

Numbering every row requires a full shuffle. Keyset pagination avoids it by taking the first rows after the previous
page's last row: each task keeps only its own top rows, and the filter on the sort column is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from trowel.operators.ordering import ValueOrder, number_rows, top_n_per_group
from trowel.operators.reshape import derive, explode_variants

# Spark only pushes a window's per-group limit down to the input tasks if it does not exceed this threshold.
_WINDOW_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

Cursor = Row | Mapping[str, object]


@dataclass(frozen=True)
class Paginator:
    """Split rows into pages of ``size`` using the sort order ``by``.

    Each group of the ``within`` columns is paginated separately, including groups with null keys.
    """

    by: ValueOrder
    within: Sequence[str]
    size: int

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("A page must hold at least one row")

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's 1-based ``position`` within its group and its ``page`` number."""
        return self._with_page(number_rows(rows, self.within, self.by, "position"))

    def page(self, rows: DataFrame, number: int) -> DataFrame:
        """Return page ``number`` of every group, with the same numbering as ``numbered``.

        Deep pages cost as much as numbering every row; use ``after`` to avoid this.
        """
        row_limit = max(number, 1) * self.size
        if row_limit > int(rows.sparkSession.conf.get(_WINDOW_LIMIT_SETTING)):
            return self.numbered(rows).filter(f"page = {number}")
        top_rows = top_n_per_group(
            rows, self.within, self.by.columns, row_limit, "position"
        )
        return self._with_page(top_rows).filter(f"page = {number}")

    def after(self, rows: DataFrame, cursor: Cursor) -> DataFrame:
        """Return the sorted page that follows ``cursor`` in its group, even if the cursor row no longer exists."""
        for column in self.within:
            rows = rows.filter(col(column).eqNullSafe(cursor[column]))
        return (
            rows.filter(self._follows(cursor))
            .orderBy(*self.by.columns)
            .limit(self.size)
        )

    def numbered_after(self, rows: DataFrame, cursor: Cursor) -> DataFrame:
        """Return the same page as ``after``, with numbering that continues from the cursor's ``position``."""
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self.within)} ORDER BY {self.by.order})"
        return self._with_page(
            derive(
                self.after(rows, cursor),
                position=f"{int(cursor['position'])}L + {row_number}",
            )
        )

    def with_cursors(self, numbered_df: DataFrame) -> DataFrame:
        """Add ``after_id``, the id of the previous page's last row, to numbered rows. It is null on the first page."""
        next_page = f"IF(position % {self.size} = 0, page + 1, NULL)"
        variants = [
            {"page": "page", "is_own": "TRUE"},
            {"page": next_page, "is_own": "FALSE"},
        ]
        page_window = f"OVER (PARTITION BY {', '.join(self.within)}, page)"
        rows = explode_variants(numbered_df, ["* EXCEPT (page)"], variants).filter(
            "page IS NOT NULL"
        )
        rows_with_cursors = derive(
            rows, after_id=f"max(IF(is_own, NULL, {self.by.tie_break})) {page_window}"
        )
        return rows_with_cursors.filter("is_own").select(
            *numbered_df.columns, "after_id"
        )

    def _with_page(self, rows: DataFrame) -> DataFrame:
        return derive(
            rows,
            position="BIGINT(position)",
            page=f"(position - 1) div {self.size} + 1",
        )

    def _follows(self, cursor: Cursor) -> Column:
        value = col(self.by.value)
        cursor_value = cursor[self.by.value]
        is_later_tie = value.eqNullSafe(cursor_value) & (
            col(self.by.tie_break) > cursor[self.by.tie_break]
        )
        if cursor_value is None:
            return is_later_tie
        return (
            is_later_tie
            | value.isNull()
            | (value < cursor_value if self.by.descending else value > cursor_value)
        )
