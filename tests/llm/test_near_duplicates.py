import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    run_reference_query,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from trowel.llm import embedding_dedup, queries
from trowel.llm.buckets import linked
from trowel.llm.embedding_dedup import PStableLSH, embedding_groups
from trowel.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    compute_pivot_distances,
    simhash_groups,
)

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def find_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_id_in_group(rows: list[tuple], group: frozenset[int]) -> int | None:
    return min(
        (rows[index][0] for index in group if rows[index][0] is not None), default=None
    )


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Build rows of unrelated texts, exact duplicates, near duplicates and an edit chain with dissimilar endpoints."""
    rng = random.Random(3)

    def replace_random_word(text: str) -> str:
        words = text.split(" ")
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    edit_chain = [prose("chain", 400)]
    while len(edit_chain) < 60:
        edit_chain.append(replace_random_word(edit_chain[-1]))
    all_texts = [prose(seed) for seed in range(40)] + [
        prose("copy").upper(),
        *[prose("copy")] * 600,
    ]
    all_texts += (
        [replace_random_word(prose("near", 200)) for _ in range(80)]
        + edit_chain
        + [prose("long", 20_000)]
    )
    rng.shuffle(all_texts)
    return [*enumerate(all_texts), *EDGE_CASE_ROWS, (None, prose("copy"))]


@pytest.fixture(scope="module")
def text_groups(texts) -> tuple[list[int], list[frozenset[int]]]:
    hash_by_text = {text: reference_simhash(text) for text in {row[1] for row in texts}}
    hashes = [hash_by_text[row[1]] for row in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    return hashes, find_components(len(texts), edges)


class TestSimHash:
    @pytest.mark.parametrize(
        "settings",
        [{}, {"chunk_rows": 4, "key_blocks": 1, "pivots": 3}],
        ids=["usual", "tiled"],
    )
    def test_groups_match_brute_force(self, spark, texts, text_groups, settings):
        hashes, groups = text_groups
        assert (
            max(
                (hashes[a] ^ hashes[b]).bit_count()
                for group in set(groups)
                for a in group
                for b in group
            )
            > 8
        )
        min_ids = [min_id_in_group(texts, group) for group in groups]
        expected = [
            (row[0], f"{simhash:016x}", min_id)
            for row, simhash, min_id in zip(texts, hashes, min_ids)
        ]
        actual = simhash_groups(
            with_conflicting_columns(table(spark, texts)), **settings
        )
        assert sorted_rows(actual.drop("kept")) == sorted_rows(expected)

    def test_keeps_one_complete_row_per_group(self, spark, texts, text_groups):
        docs = with_conflicting_columns(with_invalid_utf8(table(spark, texts), 9999))
        deduplicated = drop_near_duplicates(docs)
        expected = [
            (min_id_in_group(texts, group), "mine") for group in set(text_groups[1])
        ] + [(9999, "mine")]
        assert deduplicated.columns == docs.columns
        assert sorted_rows(deduplicated.select("doc_id", "document")) == sorted_rows(
            expected
        )

    def test_empty_input_returns_no_rows(self, spark):
        assert simhash_groups(table(spark, [])).collect() == []

    def test_tied_fingerprint_bits_are_zero(self):
        assert fingerprint(b"a B c d e") == xxh64_intdigest(
            b"a b c d", 42
        ) & xxh64_intdigest(b"b c d e", 42)

    def test_pivots_lower_bound_hamming_distance_and_prune_unrelated_pairs(self):
        hashes = np.random.default_rng(0).integers(
            1 << 64, size=(2, 5000), dtype=np.uint64
        )
        hashes[1, :1000] = hashes[0, :1000] ^ np.uint64(0x8000_0100_0020_0001)
        bound = np.abs(
            compute_pivot_distances(hashes[0], 32)
            - compute_pivot_distances(hashes[1], 32)
        ).max(axis=1)
        assert (bound <= np.bitwise_count(hashes[0] ^ hashes[1])).all()
        assert (bound[1000:] > 4).all()


class TestEmbeddings:
    @pytest.mark.parametrize("chunk_rows", [1024, 16], ids=["usual", "in tiles"])
    def test_degrees_and_groups_match_brute_force(self, spark, chunk_rows):
        rng = np.random.default_rng(5)
        center = rng.standard_normal(16)
        plane = np.linalg.qr(rng.standard_normal((16, 2))).Q
        vectors = [
            *rng.standard_normal((150, 16)),
            *(center + 0.12 * rng.standard_normal((90, 16))),
            *[center] * 40,
        ]
        vectors += [
            plane @ [np.cos(angle), np.sin(angle)] * (1 + angle)
            for angle in np.arange(0, 3, 0.199)
        ]
        vectors += [
            *(center + 0.01 * rng.standard_normal((70, 16))),
            *(-center + 0.1 * rng.random((40, 16))),
        ]
        ids = rng.permutation(len(vectors)).tolist()
        rows = [
            (vec_id, vector.tolist(), int(vec_id % 9 == 0))
            for vec_id, vector in zip(ids, vectors)
        ]

        unit_vectors = np.array(vectors) / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.98).tolist()
        edges = [
            (a, b) for a, b in similar_pairs if a != b and rows[a][2] == rows[b][2]
        ]
        min_ids = [
            min_id_in_group(rows, group) for group in find_components(len(rows), edges)
        ]
        degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
        expected = [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, degree, min_id in zip(ids, degrees, min_ids)
        ]
        actual = embedding_groups(
            table(spark, rows, VECTORS_SCHEMA), chunk_rows=chunk_rows
        )
        assert sorted_rows(actual) == sorted_rows(expected)

    def test_handles_skew_from_one_large_near_duplicate_cluster(self, spark):
        noise = "transform(sequence(1, 32), axis -> xxhash64(id, axis) / 1e19)"
        embedding = (
            f"IF(id % 3 = 0, transform({noise}, x -> 1 + x / 10), {noise}) AS embedding"
        )
        actual = embedding_groups(
            spark.range(60_000).selectExpr("id AS vec_id", embedding), scope=None
        )
        expected = [(0, True, 40_000), (19_999, False, 19_999), (19_999, True, 1)]
        assert sorted_rows(actual.groupBy("n_links", "kept").count()) == expected

    def test_counts_edges_in_small_clusters_without_pairwise_comparison(
        self, spark, monkeypatch
    ):
        captured = []
        monkeypatch.setattr(
            embedding_dedup,
            "linked",
            lambda rows, keep: captured.append(rows) or linked(rows, keep),
        )
        embedding = "transform(sequence(1, 32), axis -> xxhash64(id DIV 100, axis) / 1e19 + xxhash64(axis, id) / 1e21)"
        vectors = spark.range(30_000).selectExpr(
            "id AS vec_id", f"{embedding} AS embedding"
        )
        actual = embedding_groups(vectors, scope=None)
        assert (
            actual.filter(
                "n_links = 99 AND component_id = vec_id DIV 100 * 100"
            ).count()
            == 30_000
        )
        # Without clustering, each vector would be replicated to a tile in each of about 100 LSH tables.
        assert "buckets" not in captured[0].columns and captured[0].count() < 2 * 30_000

    def test_isolates_invalid_vectors_and_groups_duplicate_rows(self, spark):
        invalid_vectors = [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, np.nan],
            [1.0, -np.inf],
        ] * 2
        isolated = [
            (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
        ]
        isolated += [
            (20, [1.0, 2.0], None),
            (21, [1.0, 2.0], None),
            (22, [1.0, 2.0], 2),
            (23, [1.0, 2.0, 0.0], 1),
        ]
        duplicates = [
            (30, [1.0, 2.0], 1),
            (30, [1.0, 2.0], 1),
            (31, [1e300, 2e300], 1),
            (None, [1e-300, 2e-300], 1),
        ]
        expected = [(row[0], 0, row[0], True) for row in isolated] + [
            (row[0], 3, 30, row[0] == 30) for row in duplicates
        ]
        vectors = with_conflicting_columns(
            table(spark, isolated + duplicates, VECTORS_SCHEMA)
        )
        assert sorted_rows(embedding_groups(vectors)) == sorted_rows(expected)

    def test_empty_input_returns_no_rows(self, spark):
        assert (
            embedding_groups(table(spark, [], VECTORS_SCHEMA), scope=None).collect()
            == []
        )

    @pytest.mark.parametrize("corpus_size", [1000, 10**7])
    def test_lsh_meets_target_miss_rate_at_similarity_threshold(self, corpus_size):
        planes = np.linalg.qr(np.random.default_rng(1).standard_normal((3000, 64, 2))).Q
        lsh = PStableLSH.tuned(corpus_size, 0.98, miss_rate=0.05)
        scopes = np.zeros(3000, np.int64)
        anchor, near, far = (
            lsh.buckets(planes @ [cos, np.sqrt(1 - cos**2)], scopes)
            for cos in (1, 0.98, 0)
        )
        assert 0.93 < (anchor == near).any(axis=1).mean() < 0.98
        assert (anchor == far).mean() < 0.002

    def test_query_matches_reference_sql(self, spark, sample_dir):
        expected = run_reference_query(
            "similar_vector_groups", sample_dir, "embeddings"
        )
        assert sorted_rows(queries.embedding_dedup(spark, sample_dir)) == expected


def test_unrelated_vectors_have_low_bucket_collision_rate():
    vectors = np.random.default_rng(3).standard_normal((8000, 256))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    buckets = PStableLSH.tuned(len(vectors), 0.98, 1e-5).buckets(
        vectors, np.zeros(len(vectors), np.int64)
    )
    bucket_sizes = np.unique(buckets, return_counts=True)[1]
    assert bucket_sizes[bucket_sizes > 1].sum() < 0.06 * buckets.size
