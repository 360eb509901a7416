"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and returns one; ``trowel.llm.queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this subpackage.
"""
