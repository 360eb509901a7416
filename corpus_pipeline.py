"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed to the shared directory and read back,
so losing an executor only requires recomputing part of one stage.

All stages process texts of any length without truncation, treat a null ``doc_id`` as a regular ID, and return empty
output for empty input. Every stage except the last preserves its input columns, including any extra ones.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from trowel.llm.boilerplate import remove_boilerplate
from trowel.llm.cluster import stored
from trowel.llm.decontamination import drop_contaminated
from trowel.llm.language import drop_unidentified, fit_languages
from trowel.llm.packing import tokenize_and_split, pack_pieces
from trowel.llm.queries import read_table
from trowel.llm.simhash import drop_near_duplicates
from trowel.llm.tokens import tokenizer_file


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot confidently classify.

    Drops texts that are null, empty, contain no letters, or tie between languages. Documents with a null ``lang`` are
    excluded from training but still classified. Duplicate rows are kept or dropped together. If there is no labelled
    text to train on, emits a warning and returns all documents.
    """
    identifier = fit_languages(docs)
    if not identifier.languages:
        warnings.warn(
            "No document has both a language and letters, so none is dropped for its language.",
            stacklevel=2,
        )
        return docs
    return drop_unidentified(docs, identifier)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across sites.

    Mostly mirrored documents are left unchanged so that the deduplication stage can keep one copy. All rows are
    retained, including duplicates, and ``n_chars``, if present, is updated where lines were removed. Null and empty
    texts are unchanged, and a null ``source`` does not count as a site.
    """
    input_df = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    cleaned = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("original.n_chars")
        )
        cleaned = cleaned.withField("n_chars", n_chars)
    return (
        remove_boilerplate(input_df, spare_mirrors=True)
        .select(cleaned.alias("cleaned"))
        .select("cleaned.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of near duplicates.

    Keeps the smallest ID (nulls last), breaking ties by the smallest text hash. Exact duplicate rows are reduced to
    one. Null, empty and whitespace-only texts form a single group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy, quote or paraphrase a benchmark item.

    Null and empty texts are always kept. Rows that share an ID are evaluated independently; duplicate rows are kept
    or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into training sequences.

    Returns one row per piece with its token IDs, their checksum and its position in a sequence. A null or empty text
    yields one piece containing only the end-of-text token. Duplicate rows are each packed, and ties are broken by hash.
    """
    return pack_pieces(tokenize_and_split(docs, tokenizer_file())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
