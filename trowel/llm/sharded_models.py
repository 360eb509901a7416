"""Distributed training of Kneser-Ney character models of any size, stored as shards on shared storage.

Continuation counts and discounts are aggregated over all of a language's n-grams. Each order is then partitioned into
shards by context. A context has at most ``SYMBOLS`` n-grams, all in the same shard, so its per-shard total is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, shiftrightunsigned

from trowel.llm.arrays import run_offsets
from trowel.llm.cluster import Columns, literal_table, map_groups, stored
from trowel.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    SYMBOLS,
    NgramLevel,
    estimate_discount,
    build_discounted_level,
    suffix_mask,
)
from trowel.llm.shared_files import create_file, read_range
from trowel.session import create_temp_dir

# Target number of n-grams per shard, at 12 to 24 bytes each. The shard count grows with the model.
NGRAMS_PER_SHARD = 250_000
# Size limit of a worker's shard cache. Shards that do not fit are re-read on every access.
MAX_CACHE_BYTES = 128 << 20

_BYTES_PER_ENTRY = 12
_CONTEXT_PRIME = 1_000_003
_COUNT_COLUMNS = ("n", "n_draft")


class Shard(NamedTuple):
    """A file holding one partition of an order: the sorted n-gram and context keys, followed by their values."""

    uri: str
    n_grams: int
    n_contexts: int


class ShardReader:
    """Reads and caches shards for a set of models. Never evicts, since repeated scans would thrash an LRU cache."""

    def __init__(self, held_bytes: int = MAX_CACHE_BYTES):
        self._held_bytes = self._room = held_bytes
        self._held: dict[Shard, NgramLevel] = {}

    def __reduce__(self):
        return ShardReader, (self._held_bytes,)

    def read(self, shard: Shard) -> NgramLevel:
        """Load the model data in ``shard``, caching it if it fits."""
        if shard in self._held:
            return self._held[shard]
        n_entries = shard.n_grams + shard.n_contexts
        data = read_range(shard.uri, 0, n_entries * _BYTES_PER_ENTRY)
        keys = np.frombuffer(data, np.uint64, n_entries)
        ngrams, contexts = np.split(keys, [shard.n_grams])
        probs, backoff_weights = np.split(
            np.frombuffer(data, np.float32, offset=keys.nbytes), [shard.n_grams]
        )
        level = NgramLevel(ngrams, probs, contexts, backoff_weights)
        if len(data) <= self._room:
            self._held[shard] = level
            self._room -= len(data)
        return level


@dataclass(frozen=True)
class ShardedModel:
    """A file-backed character model. ``levels`` lists each order's shards, with None for an empty shard."""

    levels: list[list[Shard | None]]
    reader: ShardReader

    @property
    def size(self) -> int:
        """Total size of all shards in bytes."""
        return _BYTES_PER_ENTRY * sum(
            shard.n_grams + shard.n_contexts
            for shards in self.levels
            for shard in shards
            if shard
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol, reading one shard at a time."""
        probs = np.full(len(ngrams), 1 / SYMBOLS)
        for length, shards in enumerate(self.levels, 1):
            suffixes = ngrams & suffix_mask(length)
            shard_ids = _shard_number(suffixes >> SYMBOL_BITS, len(shards))
            sort_order = np.argsort(shard_ids, kind="stable")
            for start, end in pairwise(run_offsets(shard_ids[sort_order])):
                indices = sort_order[start:end]
                if shard := shards[shard_ids[indices[0]]]:
                    probs[indices] = self.reader.read(shard).interpolate(
                        suffixes[indices], probs[indices]
                    )
        return probs


def fit_models(
    counts: DataFrame, shard_grams: int = NGRAMS_PER_SHARD
) -> tuple[list[str], list[ShardedModel], list[ShardedModel]]:
    """Return the sorted languages, their full models fitted on ``n``, and their draft models fitted on ``n_draft``.

    ``counts`` must be materialized and have one row per ``lang`` and full-length ``gram``. A language whose ``n_draft``
    counts are all 0 uses its full model as its draft model.
    """
    spark = counts.sparkSession
    ngrams = _with_lower_orders(counts)
    counts_of_counts = [
        expr(f"array(count_if({col} = 1), count_if({col} = 2)) AS {col}")
        for col in _COUNT_COLUMNS
    ]
    level_stats = (
        ngrams.groupBy("lang", "length")
        .agg(count("*").alias("size"), *counts_of_counts)
        .collect()
    )
    discounts = {
        (row.lang, row.length, col): estimate_discount(*row[col])
        for row in level_stats
        for col in _COUNT_COLUMNS
    }
    shard_counts = {
        (row.lang, row.length): -(-row.size // shard_grams) for row in level_stats
    }
    languages = sorted({row.lang for row in level_stats})
    folder = create_temp_dir(spark, "languages")

    def write_shards(key: tuple[str, int, int], rows: pa.Table) -> list[Columns]:
        (lang, length, shard_id), entries = key, []
        ngram_keys = rows["gram"].to_numpy().view(np.uint64)
        sort_order = np.argsort(ngram_keys)
        for col in _COUNT_COLUMNS:
            ngram_counts = rows[col].to_numpy()
            if len(indices := sort_order[ngram_counts[sort_order] > 0]):
                level = build_discounted_level(
                    ngram_keys[indices],
                    ngram_counts[indices],
                    discounts[lang, length, col],
                )
                shard = _write_shard(
                    f"{folder}/{col}-{languages.index(lang)}-{length}-{shard_id}", level
                )
                entries.append(
                    {
                        "counts": col,
                        "lang": lang,
                        "length": length,
                        "number": shard_id,
                        **shard._asdict(),
                    }
                )
        return entries

    layout = [
        {"lang": lang, "length": length, "width": n_shards}
        for (lang, length), n_shards in shard_counts.items()
    ]
    layout = broadcast(
        literal_table(spark, layout, "lang string, length int, width long")
    )
    shard_id = _shard_number(shiftrightunsigned("gram", SYMBOL_BITS), F.col("width"))
    sharded_ngrams = ngrams.join(layout, ["lang", "length"]).select(
        *ngrams.columns, shard_id.alias("number")
    )
    schema = "counts string, lang string, length int, number long, uri string, n_grams long, n_contexts long"
    manifest = map_groups(
        sharded_ngrams, ["lang", "length", "number"], write_shards, schema
    )
    shards_by_key = {row[:4]: Shard(*row[4:]) for row in manifest.collect()}

    def build_model(col: str, lang: str, reader: ShardReader) -> ShardedModel:
        shards = [
            [
                shards_by_key.get((col, lang, length, shard_id))
                for shard_id in range(shard_counts[lang, length])
            ]
            for length in range(1, ORDER + 1)
        ]
        return (
            build_model("n", lang, reader)
            if col == "n_draft" and not any(shards[0])
            else ShardedModel(shards, reader)
        )

    readers = {col: ShardReader() for col in _COUNT_COLUMNS}
    return languages, *(
        [build_model(col, lang, readers[col]) for lang in languages]
        for col in _COUNT_COLUMNS
    )


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    levels = [counts.withColumn("length", lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "lang", F.col("gram").bitwiseAND(int(suffix_mask(length))).alias("gram")
        )
        continuation_counts = by_suffix.agg(
            *(expr(f"count_if({col} > 0) AS {col}") for col in _COUNT_COLUMNS)
        )
        levels.append(continuation_counts.withColumn("length", lit(length)))
    return levels[0].unionByName(stored(reduce(DataFrame.unionByName, levels[1:])))


def _shard_number(
    contexts: Column | np.ndarray, width: Column | int
) -> Column | np.ndarray:
    """Hash contexts into ``width`` shards, in Spark or NumPy. The prime modulus makes every symbol affect the hash."""
    return contexts % _CONTEXT_PRIME % width


def _write_shard(uri: str, level: NgramLevel) -> Shard:
    with create_file(uri) as stream:
        for array in (level.grams, level.contexts, level.shares, level.leftovers):
            stream.write(array.tobytes())
    return Shard(uri, len(level.grams), len(level.contexts))
