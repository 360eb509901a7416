"""Row-level rules and aggregates, written as Spark SQL expressions.

Each function takes and returns SQL strings, so the same rule works in ``selectExpr``, ``where``, ``agg`` and
``CREATE FUNCTION``. The expressions use only built-in functions, with no Python UDFs.
"""
