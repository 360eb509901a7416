"""Group near-duplicate embeddings using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine similarity of c equals a Euclidean distance of sqrt(2 - 2c). Each hash table projects a
vector onto random Gaussian directions and quantises the results, so nearby vectors tend to collide (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004). Only vectors that share a bucket in at
least one table are compared.

A large fraction of a corpus can be noisy copies of one vector, causing bucket skew that hashing cannot remove. However,
vectors within half the threshold angle of a centroid form a *clique*, so each is checked against the centroid and their
links are counted without pairwise comparison. Centroids are derived from dense buckets, so a clique is detected
regardless of its share of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from trowel.functions.expressions import aliased_columns
from trowel.llm.arrays import (
    as_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    slice_by_weight,
)
from trowel.llm.buckets import (
    CHUNK_ROWS,
    PairFilter,
    linked,
    assign_tiles,
    propagate_component_min,
)
from trowel.llm.cluster import Columns, skew_join, map_batches, stored

MIN_COSINE = 0.98
MISS_RATE = 1e-5

_CELL_WIDTH_IN_RADII = 4.0
# Collisions are expensive: a singleton entry shuffles only a few numbers, but a colliding one shuffles its full vector.
_FALSE_POSITIVES_PER_BUCKET = 0.05
_BATCH_VALUES = 1 << 19
# Number of tables and minimum bucket size for clique detection. These affect performance only; the result is the same
# for any values.
_CLIQUE_TABLES = 16
_DENSE_BUCKET_SIZE = 16


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` independent hash tables, each quantising ``projections`` projections into bins of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(cls, num_vectors: int, min_cosine: float, miss_rate: float) -> PStableLSH:
        """Choose enough projections that a vector rarely collides with any of ``num_vectors`` unrelated vectors, then
        enough tables that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
        """
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _CELL_WIDTH_IN_RADII * radius
        projections = math.ceil(
            math.log(
                _FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 100),
                _collision_probability(math.sqrt(2), width),
            )
        )
        tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(-(_collision_probability(radius, width) ** projections))
        )
        return cls(tables, projections, width)

    def buckets(self, units: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return a bucket ID per unit vector and table. Different scopes or dimensions get different buckets."""
        directions, shifts, multipliers = _sample_hash_params(self, units.shape[1])
        cells = (
            np.floor(units @ directions / self.width + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        keys = (
            (cells * multipliers)
            .reshape(len(units), self.tables, self.projections)
            .sum(axis=2)
        )
        return mix64(
            mix64(keys + multipliers[:: self.projections] // 2)
            ^ scopes.view(np.uint64)[:, None]
        ).view(np.int64)


def embedding_groups(
    vectors: DataFrame,
    scope: str | None = "label",
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Assign each row of ``vectors`` (``vec_id``, ``embedding``) to a group of near-duplicates.

    Two rows are linked if they match on the ``scope`` column, when given, and their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives, and a qualifying pair is missed with probability at most
    ``miss_rate``.

    Returns ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the minimum ID in the
    connected component) and ``kept`` (whether that is the row's own ID) for each input row.

    A row has no links if its scope is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Exact duplicates are linked to each other. A null ID is
    never the minimum of a group that has a non-null ID. Other columns are ignored, and empty input gives empty output.
    """
    rows = _with_content_hash(vectors, scope)
    distinct = stored(
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            first("scope").alias("scope"),
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    max_scope_size = (
        distinct.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    hashes = PStableLSH.tuned(max_scope_size, min_cosine, miss_rate)
    points = distinct.select("node", "copies", "scope", "embedding")
    hashed = stored(
        map_batches(
            points,
            partial(_with_buckets, hashes=hashes),
            "node long, buckets array<long>",
        )
    )
    members = _find_clique_members(points, hashed, min_cosine)

    # Join the vectors only after dropping singleton buckets, which account for most entries.
    hashed = hashed.join(members, "node", "left")
    entries = hashed.select(
        "node", "crowd", posexplode("buckets").alias("table", "bucket")
    )
    tiles = assign_tiles(entries, chunk_rows).join(points, "node")
    verified_links = linked(
        tiles, partial(_make_pair_filter, hashes=hashes, min_cosine=min_cosine)
    )
    links = stored(verified_links.unionByName(_clique_links(members)))

    degrees = links.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    nodes = propagate_component_min(
        distinct.select("node", "content", "first", "copies"), links
    ).join(degrees, "node", "left")
    return skew_join(
        rows.select("vec_id", "content"),
        stored(nodes),
        "content",
        "copies",
        spread="vec_id",
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "vec_id <=> coalesce(first, vec_id) AS kept",
    )


def _with_content_hash(vectors: DataFrame, scope: str | None) -> DataFrame:
    """Add ``content``, a 128-bit hash for exact deduplication. It is null for rows that cannot be linked."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<float>" if is_float32 else "array<double>"),
        (col(scope) if scope else lit(0)).alias("scope"),
    )
    is_valid = """scope IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"""
    digest = "struct(xxhash64(1, scope, embedding) AS high, xxhash64(2, scope, embedding) AS low)"
    content_expr = f"IF({is_valid}, {digest}, NULL) AS content"
    return rows.selectExpr(
        "vec_id", "embedding", "xxhash64(scope) AS scope", content_expr
    )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under a single projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(
        2 / math.pi
    ) / ratio * -math.expm1(-(ratio**2) / 2)


@lru_cache(maxsize=4)
def _sample_hash_params(
    hashes: PStableLSH, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample projection directions, shifts and bucket key multipliers. Seeded so every task gets the same values."""
    rng = np.random.default_rng([hashes.seed, size])
    count = hashes.tables * hashes.projections
    return (
        rng.standard_normal((size, count)),
        rng.random(count),
        rng.integers(1 << 64, size=count, dtype="u8"),
    )


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened L2-normalised vectors and their offsets. Max-abs scaling first avoids overflow when squaring."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(embeddings.value_lengths().to_numpy())
    vector_ids = offsets_to_run_ids(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[vector_ids]
    return values / np.sqrt(run_sums(values**2, offsets))[vector_ids], offsets


def _find_clique_members(
    points: DataFrame, hashed: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``node``, ``copies`` and ``crowd`` (clique ID) for vectors within half the threshold angle of a centroid.

    Vectors in dense buckets are grouped by min-label propagation, and each group's centroid is its mean direction.
    """
    entries = hashed.select(
        "node", explode(F.slice("buckets", 1, _CLIQUE_TABLES)).alias("bucket")
    )
    dense_buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("crowd"), F.count("*").alias("size")
    )
    dense_buckets = stored(dense_buckets.filter(f"size >= {_DENSE_BUCKET_SIZE}"))
    if dense_buckets.isEmpty():
        return points.selectExpr("node", "copies", "node AS crowd").limit(0)
    entries = stored(
        skew_join(entries, dense_buckets, "bucket", "size", spread="node").dropna()
    )
    # Label each vector with the minimum node ID in its buckets. A second round propagates the label to the few vectors
    # that share no bucket with that node.
    candidates = entries.groupBy("node").agg(
        F.min("crowd").alias("crowd"), collect_list("bucket").alias("buckets")
    )
    bucket_labels = candidates.select(
        "crowd", explode("buckets").alias("bucket")
    ).groupBy("bucket")
    bucket_labels = stored(
        bucket_labels.agg(F.min("crowd").alias("crowd"), F.count("*").alias("size"))
    )
    candidates = skew_join(
        entries.select("node", "bucket"), bucket_labels, "bucket", "size", spread="node"
    ).groupBy("node")
    candidates = points.join(candidates.agg(F.min("crowd").alias("crowd")), "node")
    unit_vectors = stored(
        map_batches(
            candidates,
            _with_unit_vectors,
            "node long, copies long, crowd long, unit array<double>",
        )
    )

    centroids = (
        unit_vectors.select("node", "crowd", posexplode("unit").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(
            F.sum("value").alias("total"),
            F.count("*").alias("size"),
            expr("bool_or(node = crowd) AS is_led"),
        )
        .filter("is_led")
        .groupBy("crowd", "size")
        .agg(
            *aliased_columns(
                centre="array_sort(collect_list((axis, total))).total",
                norm="sqrt(sum(total * total))",
            )
        )
    )
    dot_product = "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    is_near_centroid = f"norm > 0 AND {dot_product} >= norm * {math.sqrt((1 + min_cosine) / 2) + 1e-9}D"
    with_centroids = skew_join(
        unit_vectors, stored(centroids), "crowd", "size", spread="node"
    )
    return stored(
        with_centroids.filter(is_near_centroid).select("node", "copies", "crowd")
    )


def _clique_links(members: DataFrame) -> DataFrame:
    """Link each member to its clique's minimum node, counting all other members as its neighbours."""
    aggregations = (
        F.min("node").alias("other"),
        F.sum("copies").alias("members"),
        F.count("*").alias("size"),
    )
    with_totals = skew_join(
        members,
        stored(members.groupBy("crowd").agg(*aggregations)),
        "crowd",
        "size",
        spread="node",
    )
    return with_totals.selectExpr("node", "other", "members - copies AS neighbours")


def _with_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        values, offsets = _normalize_vectors(batch["embedding"])
        unit_vectors = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        yield {
            **{name: batch[name] for name in ("node", "copies", "crowd")},
            "unit": unit_vectors,
        }


def _with_buckets(
    batches: Iterator[pa.RecordBatch], hashes: PStableLSH
) -> Iterator[Columns]:
    return (
        {
            "node": batch["node"],
            "buckets": as_list_array(_compute_buckets(batch, hashes)),
        }
        for batch in batches
    )


def _compute_buckets(rows: pa.RecordBatch, hashes: PStableLSH) -> np.ndarray:
    """Return each row's bucket ID in every hash table."""
    dims = rows["embedding"].value_lengths().to_numpy()
    scopes = rows["scope"].to_numpy()
    buckets = np.empty((len(rows), hashes.tables), np.int64)
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        for chunk in slice_by_weight(
            np.full(len(row_indices), dim + hashes.tables * hashes.projections),
            _BATCH_VALUES,
        ):
            unit_vectors = _normalize_vectors(
                rows["embedding"].take(row_indices[chunk])
            )[0].reshape(-1, dim)
            buckets[row_indices[chunk]] = hashes.buckets(
                unit_vectors, scopes[row_indices[chunk]]
            )
    return buckets


def _make_pair_filter(
    rows: pa.RecordBatch, hashes: PStableLSH, min_cosine: float
) -> PairFilter:
    """Build a filter that keeps similar pairs, unless they share a clique or collided in an earlier table.

    This counts each link once without materialising an edge list. A row's other buckets are recomputed from its vector,
    which is cheaper than shuffling them with every entry.
    """
    unit_values, offsets = _normalize_vectors(rows["embedding"])
    dims = np.diff(offsets)
    table_ids = rows["table"].to_numpy()
    buckets = _compute_buckets(rows, hashes).T.copy()
    clique_ids = rows["crowd"].fill_null(-1).to_numpy()

    def filter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_new = (dims[left] == dims[right]) & (
            (clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right])
        )
        pending, earlier_table = np.flatnonzero(is_new), 0
        while len(pending := pending[table_ids[left[pending]] > earlier_table]):
            collided = (
                buckets[earlier_table][left[pending]]
                == buckets[earlier_table][right[pending]]
            )
            is_new[pending[collided]] = False
            pending = pending[~collided]
            earlier_table = earlier_table + 1
        left, right = left[is_new], right[is_new]

        cosines = np.empty(len(left))
        for chunk in slice_by_weight(dims[left], _BATCH_VALUES):
            chunk_dims = dims[left[chunk]]
            products = (
                unit_values[concat_ranges(offsets[left[chunk]], chunk_dims)]
                * unit_values[concat_ranges(offsets[right[chunk]], chunk_dims)]
            )
            cosines[chunk] = run_sums(products, lengths_to_offsets(chunk_dims))
        return left[cosines >= min_cosine], right[cosines >= min_cosine]

    return filter_pairs
