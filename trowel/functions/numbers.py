"""Deterministic arithmetic that does not depend on how rows are partitioned.

Money, area and targets are read as doubles. They are summed, rounded and compared as decimals, and cast back to
doubles only for ratios and the final output.
"""

DECIMAL_TYPE = "DECIMAL(24, 9)"

# Quotients that match to this many decimal places are treated as equal; any difference is floating-point error.
SCORE_DECIMAL_PLACES = 12


def to_decimal(value: str) -> str:
    """Cast ``value`` to a decimal, preserving nulls."""
    return f"CAST({value} AS {DECIMAL_TYPE})"


def decimal_or_zero(value: str) -> str:
    """Cast ``value`` to a decimal, replacing null with 0."""
    return f"coalesce({to_decimal(value)}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return f"try_divide(DOUBLE({numerator}), DOUBLE({denominator}))"


def decimal_divide(numerator: str, denominator: str) -> str:
    """Divide as decimals for use as a sort key. Equal fractions always tie, which is not guaranteed with doubles."""
    return f"try_divide({to_decimal(numerator)}, {to_decimal(denominator)})"


def ratio_at_least(value: str, total: str, threshold: str) -> str:
    """Check whether ``value / total`` is at least a positive ``threshold``, without dividing."""
    return f"({total} > 0 AND {value} >= {threshold} * {total} OR {total} < 0 AND {value} <= {threshold} * {total})"


def clip_at_zero(value: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls, so an unknown gap is not reported as 0."""
    return f"IF({value} < 0, 0, {value})"


def round_score(score: str) -> str:
    """Round a score so that floating-point error does not affect ties or threshold checks."""
    return f"round({score}, {SCORE_DECIMAL_PLACES})"


def diff_with_tolerance(left: str, right: str) -> str:
    """Return ``left - right`` for division results, or exactly 0 if they are within floating-point tolerance."""
    difference = f"(DOUBLE({left}) - DOUBLE({right}))"
    return f"IF(abs({difference}) <= 1E-{SCORE_DECIMAL_PLACES} * abs({left}), 0D, {difference})"
