"""Expressions for cleaning and matching free-text fields."""

from __future__ import annotations

from collections.abc import Iterable

from trowel.functions.expressions import literal


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces from ``text``, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``keywords``, ignoring case. The keywords must be lower-case."""
    return "({})".format(
        " OR ".join(
            f"contains(lower({text}), {literal(keyword)})" for keyword in keywords
        )
    )


def strip_suffix(text: str, suffix: str) -> str:
    """Remove a trailing ``suffix`` and any spaces before it from ``text``."""
    pattern = literal(rf" *\Q{suffix}\E\z")
    return f"regexp_replace({text}, {pattern}, '')"
