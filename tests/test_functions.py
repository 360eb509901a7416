import pytest

from trowel.functions.aggregates import value_at_max_weight, latest_value
from trowel.functions.expressions import literal, map_lookup, is_in
from trowel.functions.numbers import (
    clip_at_zero,
    to_decimal,
    decimal_divide,
    diff_with_tolerance,
    safe_divide,
    ratio_at_least,
)
from trowel.functions.products import register_product_class
from trowel.functions.text import trim_to_null, strip_suffix


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (safe_divide("1", "0"), None),
        (safe_divide("1", "NULL"), None),
        (clip_at_zero("-2"), 0),
        (clip_at_zero("INT(NULL)"), None),
        (f"{to_decimal('0.1D')} + {to_decimal('0.2D')} = {to_decimal('0.3D')}", True),
        (f"DOUBLE(round({to_decimal('1.005D')}, 2))", 1.01),
        (
            f"{decimal_divide('33.3D', '99.9D')} = {decimal_divide('0.1D', '0.3D')}",
            True,
        ),
        (diff_with_tolerance("0.1D + 0.2D", "0.3D"), 0),
        (ratio_at_least(to_decimal("0.3D"), to_decimal("0.4D"), "0.75"), True),
        (ratio_at_least("-5", "-10", "0.5"), True),
        (ratio_at_least("5", "-10", "0.5"), False),
        (ratio_at_least("5", "0", "0.5"), False),
        (is_in("1", []), False),
        (map_lookup("'c'", {"a": 1, "b": None}), None),
        (trim_to_null("'   '"), None),
        (trim_to_null("' a\\t '"), "a\t"),
        (strip_suffix("'Branch Lake  Branch'", "Branch"), "Branch Lake"),
        (strip_suffix("'Lake Branch\\n'", "Branch"), "Lake Branch\n"),
    ],
)
def test_expression_edge_cases(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected


@pytest.mark.parametrize(
    "text",
    ["Ng'o", "back\\slash\\", "' OR TRUE --", "${spark.master}", "100%_", "é\n🏠"],
)
def test_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_aggregates_ignore_nulls_and_break_ties(spark):
    rows = (
        "VALUES (NULL, 9), ('b', 5), ('a', 5), ('c', 1), ('A', NULL) AS rows (name, n)"
    )
    assert tuple(
        spark.sql(
            f"SELECT {value_at_max_weight('name', 'n')}, {latest_value('name', 'n')} FROM {rows}"
        ).first()
    ) == ("a", "b")


def test_product_classifier_is_callable_from_sql(spark):
    expected = {
        None: "Unknown",
        "": "Other",
        "Plaster repair": "Repair",
        "Masking": "Repair",
        "Masking ": "Other",
        "Plaster_Paint": "Paint",
        "Floor and PLASTER": "Plaster",
        "Floor_Storehouse": "Floor",
        "Cluster": "Floor",
        "cluster": "Other",
        "Full house": "House",
    }
    register_product_class(spark)
    products_df = spark.createDataFrame(list(expected), "string")
    classified_df = spark.sql(
        "SELECT value, product_class(value) FROM {texts}", texts=products_df
    )
    assert dict(classified_df.collect()) == expected
