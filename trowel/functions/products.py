"""Product classification and the area weights that make different products comparable."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trowel import config
from trowel.functions.expressions import case_when_label, is_in
from trowel.functions.text import contains_any

IS_SCORED = is_in("product", config.SCORED_PRODUCTS)
IS_RETAIL = is_in("product", config.RETAIL_PRODUCTS)


def product_class(text: str) -> str:
    """Return the first matching class in ``config.PRODUCT_CLASSES``, 'Unknown' for null, or 'Other' for no match."""
    rules = {
        product: f"{contains_any(text, [keyword])} OR {is_in(text, legacy_names)}"
        for product, keyword, legacy_names in config.PRODUCT_CLASSES
    }
    return case_when_label({"Unknown": f"{text} IS NULL", **rules}, otherwise="Other")


def weighted_area(area: str, is_floor: str) -> str:
    """Convert ``area`` to floor-equivalent square metres (sqme), weighted by the work required."""
    return f"{area} * IF({is_floor}, 1.0, {config.NON_FLOOR_WEIGHT})"


def register_product_class(spark: SparkSession) -> None:
    """Register ``product_class(text)`` as a temporary SQL function. Spark inlines it, so it adds no overhead."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION product_class(text STRING) RETURNS STRING "
        f"RETURN {product_class('text')}"
    )
