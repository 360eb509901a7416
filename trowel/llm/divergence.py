"""Measure vocabulary divergence between the sources of a language, and find each source's distinctive terms.

A term's smoothed relative frequency in a source is an integer in parts per billion. Two frequencies are compared by
the triangular discrimination (p - q)^2 / (p + q), rounded down, so all results are exact. A frequency depends only on
the term's count, and there are far fewer distinct counts than terms. Terms with equal counts are therefore grouped into
one histogram *bin*, which is evaluated once and weighted by its multiplicity. Terms absent from a source form its
zero-count bin and are never enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, struct

from trowel.functions.expressions import aliased_columns
from trowel.llm.arrays import buffer_batches, run_offsets, run_sums
from trowel.llm.cluster import Columns, skew_join, map_batches, stored
from trowel.operators.joins import join_aggregate
from trowel.operators.ordering import top_n_per_group
from trowel.operators.reshape import derive, explode_variants, union_by_name

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SMOOTHING = 2
# Sources are compared in tiles of about this many per side, so no single task processes all of a language's pairs.
SOURCES_PER_BLOCK = 64

_COUNT_BATCH_BYTES = 16 << 20
# Byte translation table that maps non-letter ASCII characters to a space and A-Z to a-z.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


class TermProfiles(NamedTuple):
    """Materialized term counts for a corpus. A *profile* is the surrogate key of a (language, source) pair.

    ``profiles`` has ``profile``, ``lang``, ``source``, the source's distinct term count ``n_terms`` and ``total``
    occurrences, and the language's ``vocabulary`` size, ``lang_total`` and ``n_sources``. ``counts`` has one row per
    ``profile`` and ``term``, with the term's count in that profile (``n``) and in the whole language (``lang_n``).
    """

    profiles: DataFrame
    counts: DataFrame


def build_term_profiles(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> TermProfiles:
    """Count terms by language and source over the full texts of ``docs`` (``text``, ``lang``, ``source``).

    A term is a run of ASCII letters and non-ASCII characters; only A-Z is lowercased. A language's vocabulary contains
    the terms that occur in at least ``min_documents`` of its documents. A null text, language or source is treated as
    an empty string, and a source with no terms still gets a profile. Duplicate rows are counted separately, other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        *aliased_columns(
            **{
                name: f"coalesce(STRING({name}), '')"
                for name in ("lang", "source", "text")
            }
        )
    )
    subtotals = map_batches(
        texts,
        _count_terms,
        "lang string, source string, term string, n long, n_docs long",
    )
    term_counts = stored(
        subtotals.groupBy("lang", "source", "term").agg(
            *aliased_columns(n="sum(n)", n_docs="sum(n_docs)")
        )
    )
    vocabulary = stored(
        term_counts.filter("term != ''")
        .groupBy("lang", "term")
        .agg(*aliased_columns(lang_n="sum(n)", lang_docs="sum(n_docs)"))
        .filter(f"lang_docs >= {min_documents}")
    )
    vocab_counts = stored(
        join_aggregate(
            term_counts.drop("n_docs"),
            vocabulary.drop("lang_docs"),
            ["lang", "term"],
            "inner",
        )
    )

    sources = (
        union_by_name(vocab_counts, term_counts.select("lang", "source").distinct())
        .groupBy("lang", "source")
        .agg(*aliased_columns(n_terms="count(term)", total="coalesce(sum(n), 0)"))
    )
    languages = (
        union_by_name(vocabulary, sources.select("lang", "source"))
        .groupBy("lang")
        .agg(
            *aliased_columns(
                vocabulary="count(term)",
                lang_total="coalesce(sum(lang_n), 0)",
                n_sources="count(source)",
            )
        )
    )
    profiles = stored(
        join_aggregate(sources, languages, ["lang"]).withColumn(
            "profile", monotonically_increasing_id()
        )
    )
    join_key = "struct(lang, source) AS owner"
    profile_ids = profiles.selectExpr(join_key, "profile", "n_terms")
    counts = skew_join(
        vocab_counts.selectExpr(join_key, "term", "n", "lang_n"),
        profile_ids,
        "owner",
        "n_terms",
        spread="term",
    )
    return TermProfiles(
        profiles, stored(counts.select("profile", "term", "n", "lang_n"))
    )


def distinctive_terms(corpus: TermProfiles, top_n: int = TOP_TERMS) -> DataFrame:
    """Return the ``top_n`` most overrepresented terms in each source, relative to its language.

    Output columns are ``lang``, ``source``, ``item`` (the term), ``value`` (its discrimination) and a 1-based ``rank``
    by descending value, with ties in UTF-8 order. Only bins that can reach the top ``top_n`` are expanded into terms.
    """
    bins = corpus.counts.groupBy("profile", "n", "lang_n").agg(
        *aliased_columns(multiplicity="count(*)")
    )
    frequencies = derive(
        _with_profile(bins, corpus, "lang_n"),
        p=_smoothed_share("n", "total"),
        q=_smoothed_share("lang_n", "lang_total"),
    )
    scored_bins = stored(
        frequencies.filter("p > q").select(
            *bins.columns, *aliased_columns(value=_discrimination("p", "q"))
        )
    )

    score_counts = scored_bins.groupBy("profile", "value").agg(
        *aliased_columns(multiplicity="sum(multiplicity)")
    )
    # Each distinct score has at least one term, so the ``top_n`` highest scores cover the top terms.
    rank_offset = "sum(multiplicity) OVER (PARTITION BY profile ORDER BY value DESC) - multiplicity AS ahead"
    top_scores = top_n_per_group(
        score_counts, ["profile"], [desc("value")], top_n, "level"
    ).selectExpr("profile", "value", rank_offset)
    top_bins = scored_bins.join(
        top_scores.filter(f"ahead < {top_n}"), ["profile", "value"]
    )

    candidate_terms = corpus.counts.join(top_bins, ["profile", "n", "lang_n"])
    terms = top_n_per_group(
        candidate_terms, ["profile", "value"], ["term"], top_n, "tie"
    )
    ranked = terms.selectExpr(
        "profile", "term AS item", "value", "INT(ahead + tie) AS rank"
    ).filter(f"rank <= {top_n}")
    return ranked.join(corpus.profiles, "profile").select(
        "lang", "source", "item", "value", "rank"
    )


def source_distances(
    corpus: TermProfiles, sources_per_block: int = SOURCES_PER_BLOCK
) -> DataFrame:
    """For each source, rank the other sources in its language by discrimination summed over the full vocabulary.

    Output columns are ``lang``, ``source``, ``item`` (the other source), ``value`` (the sum) and a 1-based ``rank`` by
    descending value, with ties in UTF-8 order. A baseline sum is computed from the histogram bins alone, assuming the
    two sources share no terms. It is then corrected for each shared term.
    """

    def build_join_side(df: DataFrame, salt_col: str, *columns: str) -> DataFrame:
        frequency_cols = aliased_columns(
            p=_smoothed_share("n", "total"), absent=_smoothed_share("0", "total")
        )
        blocks_expr = f"ceil(n_sources / {sources_per_block}) AS blocks"
        side = struct("profile", *frequency_cols).alias("side")
        return _with_profile(df, corpus, salt_col).select(
            "lang", expr(blocks_expr), side, *columns
        )

    both_absent_score = _discrimination("one.absent", "other.absent")
    # Treat each side's zero-count bin as the full vocabulary; the remaining bins correct for the overcount.
    zero_bins = corpus.profiles.selectExpr(
        "profile", "0L AS n", "vocabulary AS multiplicity"
    )
    bins = union_by_name(
        corpus.counts.groupBy("profile", "n").agg(
            *aliased_columns(multiplicity="count(*)")
        ),
        zero_bins,
    )
    bin_score = f"{_discrimination('one.p', 'other.absent')} - IF(n = 0 AND one.profile < other.profile, 0, {both_absent_score})"
    baseline_pairs = _tiled_join(
        build_join_side(bins, "n", "n", "multiplicity"),
        build_join_side(zero_bins, "n"),
        ["lang"],
        "one.profile != other.profile",
    )

    terms = build_join_side(corpus.counts, "term", "term")
    baseline_score = f"{_discrimination('one.p', 'other.absent')} + {_discrimination('one.absent', 'other.p')} - {both_absent_score}"
    shared_terms = _tiled_join(
        terms, terms, ["lang", "term"], "one.profile < other.profile"
    )

    pair_keys = [
        "least(one.profile, other.profile) AS first",
        "greatest(one.profile, other.profile) AS second",
    ]
    distances = (
        baseline_pairs.selectExpr(*pair_keys, f"multiplicity * ({bin_score}) AS value")
        .unionByName(
            shared_terms.selectExpr(
                *pair_keys,
                f"{_discrimination('one.p', 'other.p')} - ({baseline_score}) AS value",
            )
        )
        .groupBy("first", "second")
        .agg(*aliased_columns(value="sum(value)"))
    )
    directions = [
        {"profile": "first", "partner": "second"},
        {"profile": "second", "partner": "first"},
    ]
    rank_expr = (
        "row_number() OVER (PARTITION BY profile ORDER BY value DESC, item) AS rank"
    )
    return (
        explode_variants(distances, ["value"], directions)
        .join(
            corpus.profiles.selectExpr("profile AS partner", "source AS item"),
            "partner",
        )
        .join(corpus.profiles, "profile")
        .selectExpr("lang", "source", "item", "value", rank_expr)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count occurrences and documents by source and term, sorting in bulk. A text with no terms gets the term ""."""
    for batch in map(pa.concat_batches, buffer_batches(batches, _COUNT_BATCH_BYTES)):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        group_offsets = run_offsets(
            *(
                batch[name].dictionary_encode().indices.to_numpy()
                for name in ("lang", "source")
            )
        )
        group_start_by_row = np.repeat(group_offsets[:-1], np.diff(group_offsets))

        _, offsets_buffer, data_buffer = batch["text"].buffers()
        normalized_buffers = [
            None,
            offsets_buffer,
            pa.py_buffer(data_buffer.to_pybytes().translate(_NORMALIZATION_TABLE)),
        ]
        tokens = pc.ascii_split_whitespace(
            pa.Array.from_buffers(batch["text"].type, len(batch), normalized_buffers)
        )
        terms = tokens.flatten().dictionary_encode()
        term_doc_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | tokens.value_parent_indices().to_numpy()
        )
        term_ids, group_starts = (
            term_doc_keys >> 32,
            group_start_by_row[term_doc_keys & 0xFFFFFFFF],
        )
        runs = run_offsets(term_ids, group_starts)
        yield {
            **{
                name: batch[name].take(group_starts[runs[:-1]])
                for name in ("lang", "source")
            },
            "term": terms.dictionary.take(term_ids[runs[:-1]]),
            "n": np.diff(runs),
            "n_docs": run_sums(np.diff(term_doc_keys, prepend=-1) != 0, runs, np.int64),
        }


def _with_profile(df: DataFrame, corpus: TermProfiles, salt_col: str) -> DataFrame:
    return skew_join(df, corpus.profiles, "profile", "n_terms", salt_col)


def _smoothed_share(count: str, total: str) -> str:
    """Return SQL for a smoothed relative frequency. Uses a decimal, as scaling a count of 10^10 overflows a long."""
    scaled = f"CAST({count} + {SMOOTHING} AS DECIMAL(20)) * {SCALE}"
    return f"1 + {scaled} DIV ({total} + {SMOOTHING} * greatest(vocabulary, 1))"


def _discrimination(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Join on ``keys`` with one tile per pair of blocks, aliasing the ``side`` structs as ``one`` and ``other``."""
    block_id = "pmod(xxhash64(side.profile), blocks)"
    all_block_ids = "explode(sequence(0, blocks - 1))"
    passthrough_cols = "* EXCEPT (side, blocks)"
    left = left_df.selectExpr(
        passthrough_cols,
        "side AS one",
        f"{block_id} AS tile_row",
        f"{all_block_ids} AS tile_column",
    )
    right = right_df.selectExpr(
        *keys,
        "side AS other",
        f"{all_block_ids} AS tile_row",
        f"{block_id} AS tile_column",
    )
    return left.join(right, [*keys, "tile_row", "tile_column"]).filter(condition)
