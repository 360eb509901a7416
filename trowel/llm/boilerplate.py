"""Remove boilerplate lines that appear on many sites, such as cookie notices, menus and share buttons.

A line repeated within one site may be real content, so only lines shared by many sites count as boilerplate. Each
line's distinct site count is estimated with a HyperLogLog sketch, whose size is bounded however common the line is.
Exact counts are computed only when the estimate is too close to the threshold to trust. Everything runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trowel.llm.cluster import document_key, skew_join, stored

MIN_SITES = 5
SKETCH_BITS = 10
MIRROR_SHARE = 0.8

_WHITESPACE = " \t\r\f\v"
# An estimate is trusted when it lies this many standard errors from the threshold.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``text``.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``site_col``), adding or overwriting ``n_lines`` and
    ``n_removed`` and leaving other columns unchanged. Text is split on line feeds, and lines are compared by a 64-bit
    hash of their trimmed content. Blank lines are always kept. Null sites do not count towards a line's site count,
    but their documents are still cleaned. Null text stays null and has zero lines. Rows with null or duplicate ids
    and duplicate rows are cleaned like any other. Empty input produces empty output.

    An article mirrored on many sites looks like boilerplate, so only each site's own header would remain. With
    ``spare_mirrors``, a document is left unchanged if at least ``MIRROR_SHARE`` of its characters would be removed,
    so that downstream deduplication can keep one copy.
    """
    lines = stored(line_occurrences(docs, site_col))
    boilerplate_lines = find_boilerplate_lines(
        lines, build_site_sketches(lines), min_sites
    )
    removed_positions = (
        skew_join(
            lines.drop("site"),
            boilerplate_lines,
            "line",
            "occurrences",
            spread="document",
        )
        .filter("occurrences IS NOT NULL")
        .groupBy("document")
        .agg(collect_set("position").alias("removed"))
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    should_clean = col("removed").isNotNull()
    joined_docs = (
        docs.select(struct("*").alias("row"))
        .withColumn("document", document_key("row"))
        .join(removed_positions, "document", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "rest", when(should_clean, array_join(expr(remaining_lines_expr), "\n"))
        )
    )
    if spare_mirrors:
        remaining_length = length(btrim("rest", lit(_WHITESPACE + "\n")))
        should_clean &= remaining_length > (1 - MIRROR_SHARE) * length("row.text")
    cleaned_row = (
        col("row")
        .withField("text", when(should_clean, col("rest")).otherwise(col("row.text")))
        .withField("n_lines", coalesce(array_size("lines"), lit(0)))
        .withField("n_removed", when(should_clean, array_size("removed")).otherwise(0))
    )
    return joined_docs.select(cleaned_row.alias("row")).select("row.*")


def line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line with its ``document`` key, ``position``, and hashed ``line`` and ``site``."""
    return docs.select(
        document_key().alias("document"),
        when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site"),
        posexplode(transform(split("text", "\n"), _line_hash)).alias(
            "position", "line"
        ),
    ).filter("line IS NOT NULL")


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Aggregate ``occurrences`` and an HLL ``sketch`` of sites per ``line``. Sketches are built map-side and merged."""
    return lines.groupBy("line").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch"),
        count("*").alias("occurrences"),
    )


def find_boilerplate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    min_sites: int,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites: ``line``, ``occurrences``, ``sites`` and its ``is_exact`` flag."""
    if min_sites < 2:
        raise ValueError(
            "A line must be on two sites at least to count as boilerplate."
        )
    error_margin = math.ceil(
        min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimates = stored(
        sketches.select(
            "line", "occurrences", hll_sketch_estimate("sketch").alias("sites")
        ).filter(f"occurrences >= {min_sites} AND sites >= {min_sites - error_margin}")
    )
    is_above_margin = col("sites") > min_sites + error_margin
    exact_counts = (
        skew_join(
            lines,
            estimates.filter(~is_above_margin).drop("sites"),
            "line",
            "occurrences",
            spread="document",
        )
        .filter("occurrences IS NOT NULL")
        .groupBy("line", "occurrences")
        .agg(count_distinct("site").alias("sites"))
        .filter(f"sites >= {min_sites}")
    )
    approx_counts = estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    return stored(
        approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))
    )


def _line_hash(line: Column) -> Column:
    content = btrim(line, lit(_WHITESPACE))
    return when(content != "", xxhash64(content))
