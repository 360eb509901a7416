"""Dataset definitions, with one package per business area.

Functions that take a ``Snapshot`` or DataFrames define reusable intermediate datasets and preserve exact decimals.
Functions that take ``(spark, data_dir)`` are job entry points. The ``.sql`` file named after a job contains the
equivalent DuckDB query and is used only by tests (see ``trowel.crosschecks``).
"""
