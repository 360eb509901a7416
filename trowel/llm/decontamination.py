"""Detect documents that contain benchmark items, either verbatim or paraphrased.

A single latent semantic space is fitted to the corpus passages, and the benchmark passages are stored in an inverted
index keyed by their distinctive terms. When a corpus passage has high cosine similarity to a passage retrieved from the
index, the surrounding document span is aligned with the full benchmark item and evaluated against ``LeakRules``.

The corpus is scanned three times regardless of benchmark size. The benchmark is indexed on the executors, as shards in
the shared directory, and is never collected to the driver.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from trowel.llm.alignment import BenchmarkItem, LeakRules
from trowel.llm.arrays import SLICE_BYTES, slice_by_bytes, buffer_batches, run_offsets
from trowel.llm.characters import Words, tokenize
from trowel.llm.cluster import Columns, document_key, map_batches, map_groups, stored
from trowel.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    InvertedIndex,
    LatentSpace,
    Passages,
    cosine_search,
    fit_latent_space,
)
from trowel.llm.shared_files import create_file, open_file
from trowel.operators.joins import broadcast_if_small
from trowel.session import create_temp_dir

# Approximate bytes of benchmark text per shard. A loaded shard uses six times this much memory.
SHARD_BYTES = 4 << 20
# Shards cached per worker. The rest are re-read once per ``_SEARCH_BATCH_BYTES`` of text, at which size reading a shard
# costs less than searching it.
_MAX_CACHED_SHARDS = 8
_SEARCH_BATCH_BYTES = 16 << 20

_MATCHES_SCHEMA = """document struct<doc_id: long, digest: long>, item_id long, kind string, cosine double, overlap double,
    longest_run int, has_answer boolean"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``kind``, and the best span's metrics.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If ``answer`` names a column, it is appended to the item's
    text. Items are evaluated in full, regardless of length. Words are case-insensitive runs of letters and digits, or
    single letters in scripts without spaces. Null and empty texts never match. Rows with the same id and text count as
    one document, and rows with the same ``item_id`` as one item. Null ids are preserved and other columns are ignored.
    The result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, answer, rules, shard_bytes)
    return matches.select("document.doc_id", *matches.columns[1:])


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` for each row of ``docs``, plus the ``find_leaks`` columns
    for the item with the highest overlap. Ties are broken by the smallest ``item_id``.
    """
    matches = _find_matches(docs, benchmark, answer, rules, SHARD_BYTES)
    leaks = matches.groupBy("document").agg(
        count("*").alias("n_items"),
        min_by(struct(*matches.columns[1:]), struct(-col("overlap"), "item_id")).alias(
            "worst"
        ),
    )
    return (
        docs.select(document_key().alias("document"))
        .join(leaks, "document", "left")
        .fillna(0, "n_items")
        .selectExpr(
            "document.doc_id", "n_items > 0 AS contaminated", "n_items", "worst.*"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no match, preserving all columns."""
    contaminated_keys = _find_matches(
        docs, benchmark, answer, rules, SHARD_BYTES
    ).select("document")
    keyed_docs = docs.select(struct("*").alias("row")).withColumn(
        "document", document_key("row")
    )
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "document", "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _Shard:
    """A searchable index over a subset of the benchmark items."""

    item_ids: pa.Array
    words: Words
    answer_words: np.ndarray
    passages: Passages
    cells: InvertedIndex

    def search(
        self,
        space: LatentSpace,
        rules: LeakRules,
        doc_keys: pa.Array,
        words: Words,
        passages: Passages,
    ) -> Iterator[Columns]:
        """Yield matches for this shard's items in a batch of documents, already split into words and passages."""
        best_matches, seen = {}, set()
        for doc_idx, item_idx, start, cosine in self._candidates(
            space, rules, passages
        ):
            item_slice = slice(*self.words.offsets[item_idx : item_idx + 2])
            best_overlap = best_matches.get((doc_idx, item_idx), {}).get("overlap", 0)
            padding = PASSAGE_WORDS + max(
                (item_slice.stop - item_slice.start) // 2 - STRIDE, 0
            )
            if (
                best_overlap == 1
                or (span_key := (doc_idx, item_idx, 2 * start // padding)) in seen
            ):
                continue
            seen.add(span_key)
            item = BenchmarkItem.of(
                self.words.hashes[item_slice],
                self.words.lengths[item_slice],
                self.answer_words[item_idx],
            )
            doc_hashes = words.hashes[
                words.offsets[doc_idx] : words.offsets[doc_idx + 1]
            ]
            metrics = rules.judge(
                item,
                doc_hashes[max(start - padding, 0) : start + len(item.words) + padding],
                space,
            )
            if metrics and metrics["overlap"] > best_overlap:
                best_matches[doc_idx, item_idx] = {"cosine": cosine, **metrics}
        if best_matches:
            (doc_indices, item_indices), matches = zip(*best_matches), list(
                best_matches.values()
            )
            columns = {name: [match[name] for match in matches] for name in matches[0]}
            yield {
                "document": doc_keys.take(list(doc_indices)),
                "item_id": self.item_ids.take(list(item_indices)),
                **columns,
            }

    def _candidates(
        self, space: LatentSpace, rules: LeakRules, passages: Passages
    ) -> Iterator[tuple]:
        """Yield (document index, item index, implied start word, best cosine) tuples, most similar first."""
        for doc_hits, item_hits, cosine in cosine_search(
            space, self.passages, self.cells, passages, rules.min_cosine
        ):
            keys = (
                passages.text[doc_hits],
                self.passages.text[item_hits],
                passages.start[doc_hits] - self.passages.start[item_hits],
            )
            order = np.lexsort((-cosine, *keys))
            best = order[run_offsets(*(key[order] for key in keys))[:-1]]
            best = best[np.argsort(-cosine[best], kind="stable")]
            yield from zip(*(column[best].tolist() for column in (*keys, cosine)))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A broadcastable handle to all benchmark shards. Each worker caches the first few until it runs another job."""

    uris: Sequence[str]

    @cached_property
    def _held(self) -> list[_Shard]:
        return list(map(_read_shard, self.uris[:_MAX_CACHED_SHARDS]))

    def shards(self) -> Iterator[_Shard]:
        return chain(self._held, map(_read_shard, self.uris[_MAX_CACHED_SHARDS:]))


def _write_shard(uri: str, items: pa.Table, space: LatentSpace) -> None:
    ids, texts, answers = (
        items[name].combine_chunks() for name in ("item_id", "text", "answer")
    )
    words, buffer = tokenize(texts), io.BytesIO()
    np.savez(
        buffer,
        ids=ids.fill_null(0).to_numpy(),
        lacks_id=ids.is_null().to_numpy(zero_copy_only=False),
        answer_words=np.diff(tokenize(answers).offsets),
        **words._asdict(),
        **{
            f"cell_{name}": array
            for name, array in InvertedIndex.of(space, Passages(words))
            ._asdict()
            .items()
        },
    )
    with create_file(uri) as stream:
        stream.write(buffer.getvalue())


def _read_shard(uri: str) -> _Shard:
    with open_file(uri) as stream:
        arrays = np.load(io.BytesIO(stream.read()))
    words = Words(*(arrays[name] for name in Words._fields))
    ids = pa.array(arrays["ids"], mask=arrays["lacks_id"])
    inverted_index = InvertedIndex(
        *(arrays[f"cell_{name}"] for name in InvertedIndex._fields)
    )
    return _Shard(ids, words, arrays["answer_words"], Passages(words), inverted_index)


def _write_benchmark_shards(
    benchmark: DataFrame, answer: str | None, space: Broadcast, shard_bytes: int
) -> list[str]:
    """Deduplicate the items, write them as hash-partitioned shards, and return the shard URIs."""
    answer_col = (col(answer) if answer else lit(None)).cast("string")
    items = benchmark.select(
        col("item_id").cast("long"), concat_ws(" ", "text", answer_col), answer_col
    )
    items = items.toDF("item_id", "text", "answer")
    num_shards = (
        1 + (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // shard_bytes
    )
    folder = create_temp_dir(benchmark.sparkSession, "benchmark")

    def write_group(key: tuple[int], rows: pa.Table) -> list[Columns]:
        _write_shard(uri := f"{folder}/shard-{key[0]}.npz", rows, space.value)
        return [{"uri": uri}]

    sharded_items = items.distinct().withColumn(
        "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
    )
    return sorted(
        row.uri
        for row in map_groups(
            sharded_items, ["shard"], write_group, "uri string"
        ).collect()
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None,
    rules: LeakRules,
    shard_bytes: int,
) -> DataFrame:
    corpus = docs.select(document_key().alias("document"), "text")
    space = docs.sparkSession.sparkContext.broadcast(
        fit_latent_space(corpus, rules.rank)
    )
    matches = stored(
        _search_shards(
            corpus,
            space,
            _write_benchmark_shards(benchmark, answer, space, shard_bytes),
            rules,
        )
    )
    space.destroy()
    metrics = struct("overlap", "longest_run", "has_answer", "cosine", "kind")
    best_matches = matches.groupBy("document", "item_id").agg(
        F.max(metrics).alias("best")
    )
    return best_matches.select("document", "item_id", "best.*")


def _search_shards(
    corpus: DataFrame, space: Broadcast, shard_uris: Sequence[str], rules: LeakRules
) -> DataFrame:
    batch_bytes = (
        _SEARCH_BATCH_BYTES if len(shard_uris) > _MAX_CACHED_SHARDS else SLICE_BYTES
    )
    index = corpus.sparkSession.sparkContext.broadcast(_BenchmarkIndex(shard_uris))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffered in buffer_batches(batches, batch_bytes):
            slices = (
                batch[part]
                for batch in buffered
                for part in slice_by_bytes(batch["text"])
            )
            tokenized_batches = [
                (rows["document"], words := tokenize(rows["text"]), Passages(words))
                for rows in slices
            ]
            for shard in index.value.shards():
                for tokenized_batch in tokenized_batches:
                    yield from shard.search(space.value, rules, *tokenized_batch)

    return map_batches(corpus, search_partition, _MATCHES_SCHEMA)
