"""Queries that run each corpus operator with its production parameters on the tables in a data directory.

documents       doc_id, text, lang, source
labels          doc_id, quality
benchmark       item_id, text
embeddings      vec_id, embedding, label
pages           page_id, url, html
conversations   conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, expr, lit, sha2

from trowel.llm.boilerplate import remove_boilerplate
from trowel.llm.cluster import new_scratch_path, stored
from trowel.llm.decontamination import flag_contaminated
from trowel.llm.divergence import (
    distinctive_terms,
    source_distances,
    build_term_profiles,
)
from trowel.llm.embedding_dedup import embedding_groups
from trowel.llm.language import fit_languages, identify_languages
from trowel.llm.licenses import fit_license_classifier, scan_licenses
from trowel.llm.packing import tokenize_and_split, pack_pieces
from trowel.llm.prefix_trie import PrefixTrie, build_trie, ending_digests
from trowel.llm.quality import document_statistics, fit_quality, score_quality
from trowel.llm.quality_rules import apply_rules
from trowel.llm.simhash import simhash_groups
from trowel.llm.token_files import read_token_files, write_token_files
from trowel.llm.tokens import tokenizer_file
from trowel.llm.warc import fetch_pages, write_archives

__all__ = [
    "best_fit_packing",
    "conversation_trie",
    "decontamination",
    "embedding_dedup",
    "language_id",
    "license_scan",
    "line_dedup",
    "quality_rules",
    "quality_scores",
    "simhash_dedup",
    "source_divergence",
    "token_files",
    "warc_round_trip",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and return each document's text and line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, and include the evidence for each match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's position and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file()
    )
    return _with_checksum(read_token_files(spark, folder))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences, and return each piece's position and token id checksum."""
    return pack_pieces(
        _with_checksum(
            tokenize_and_split(
                read_table(spark, data_dir, "documents"), tokenizer_file()
            )
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license declared in each document, if any."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_classifier(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training to measure accuracy."""
    statistics = stored(document_statistics(read_table(spark, data_dir, "documents")))
    held_out = _in_fold(0, of=5)
    forest = fit_quality(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(statistics, forest).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back through the capture index, and summarize each record."""
    pages = read_table(spark, data_dir, "pages")
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(pages, folder)
    return fetch_pages(pages, folder).selectExpr(
        "page_id",
        "BIGINT(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count, and the savings from caching its subtree."""
    return trie_report(build_trie(read_table(spark, data_dir, "conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes, keyed by smallest member and depth, with a digest of the conversations ending at each."""
    nodes = trie.nodes.join(ending_digests(trie.endings), "node", "left").drop(
        "node", "parent", "content"
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and whether it passes the document-level and host-level quality rules."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept host".split()
    rule_results = apply_rules(read_table(spark, data_dir, "documents"))
    return rule_results.selectExpr(*columns, "size(host_rules) > 0 AS host_blocked")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise source distances and each source's ten most distinctive terms, per language."""
    profiles = build_term_profiles(read_table(spark, data_dir, "documents"))
    pairs = source_distances(profiles).withColumn("part", lit("pair"))
    terms = distinctive_terms(profiles).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return expr(f"crc32(BINARY(STRING(doc_id))) % {of} <=> {fold}")


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
