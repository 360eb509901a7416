"""Trowel: Spark analytics for a field business that sells and builds floors and plaster.

Every job is a function that takes ``(spark, data_dir, ...)`` and returns a DataFrame; ``trowel.jobs`` lists them all.
"""

__version__ = "0.1.0"
