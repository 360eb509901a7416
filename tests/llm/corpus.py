"""Helpers for building small test corpora. All languages, texts, sites and invalid bytes are synthetic."""

from __future__ import annotations

import random
from itertools import batched

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trowel import crosschecks

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES_BY_LANG = {
    "ka": "ka ki ko mu ne ta shi ra yo n".split(),
    "or": "or ung sch ver ge ich ä zt eit b".split(),
    "le": "le eau on qu é oi re ment x ç".split(),
    "ру": "ра ст ов ни ко ле ы ж".split(),
}

# Nulls in every column, empty and blank texts, no letters, multi-byte characters, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "ka", "odd"),
    (9002, "", None, "odd"),
    (9003, " \t\r\n\n ", "ka", None),
    (9004, "12 34 !?", None, None),
    (None, "a text without an id", None, "odd"),
    (9005, "İstanbul ΟΔΟΣ 屋根 🏠 é a b <|endoftext|> it's \x00", None, "odd"),
    (9006, "the very same row", None, "odd"),
    (9006, "the very same row", None, "odd"),
    (9006, "another text under that id", None, "odd"),
    (-7, "x" * 3000, None, "odd"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row document line lines position site node first copies bucket score length n size draw grams words
    paragraph family label content digest payload removed rest kept verdict measured _hot _route""".split()

# Query plan markers indicating that rows pass through Python.
PYTHON_PLAN_NODES = ("Python", "Arrow", "Pandas", "ExistingRDD")


def prose(seed: object, words: int = 80, lang: str = "ka", per_line: int = 25) -> str:
    """Generate sentences in a synthetic language where short words are common and long words are rare."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.choice([1, 1, 2, 3, 4, 4])))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(line).capitalize() + "." for line in batched(tokens, per_line)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions, padding short tuples with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS `a.map`")


def with_invalid_utf8(docs: DataFrame, doc_id: int) -> DataFrame:
    """Add a document whose bytes are not valid UTF-8."""
    invalid_df = docs.sparkSession.sql(
        f"SELECT {doc_id}L AS doc_id, STRING(X'6B61FF206B69C3') AS text"
    )
    return docs.unionByName(invalid_df, allowMissingColumns=True)


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_reference_query(query_name: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a DuckDB reference query against one table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted_rows(
            connection.execute(crosschecks.build_query(query_name)).fetchall()
        )
