"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

The passage-term matrix A has one row per corpus passage and is never materialised. Each task adds its rows'
contribution to the sketch A^T A Omega, for a random matrix Omega. Only that terms-by-rank sketch is collected and
factorised (the Nystrom method of Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trowel.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)
from trowel.llm.characters import Words, tokenize
from trowel.llm.cluster import sum_over_texts

STRIDE = 12
PASSAGE_WORDS = 2 * STRIDE

# Size of the hashed vocabulary. Term 0 is reserved for padding.
TERMS = 1 << 20
# Number of matrix columns. Half are dedicated to the most frequent terms; other terms are hashed into the rest.
COLUMNS = 1 << 13

# A term is common if its passage frequency exceeds both this fraction and this count.
_COMMON_TERM_FRACTION = 0.01
_COMMON_TERM_MIN_PASSAGES = 100
# Cap the IDF at that of a term found in this fraction of passages, so a few rare words cannot dominate.
_RARE_TERM_FRACTION = 0.001
_CELL_GROUP_SIZE = 6
_OVERSAMPLING = 8
_CACHE_BLOCK_ROWS = 2048
_PROBE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 12


def hashes_to_terms(words: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return np.maximum(words & (TERMS - 1), 1)


class Passages:
    """Sliding windows over each text with 50% overlap. A passage is two adjacent strides of ``STRIDE`` words."""

    def __init__(self, words: Words):
        word_counts = np.diff(words.offsets)
        stride_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        stride_offsets = lengths_to_offsets(stride_counts)
        passage_counts = np.maximum(stride_counts - 1, 0)
        self.strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
        self.strides.ravel()[
            concat_ranges(stride_offsets[:-1] * STRIDE, word_counts)
        ] = hashes_to_terms(words.hashes)
        self.first_stride = concat_ranges(stride_offsets[:-1], passage_counts)
        self.text = np.repeat(np.arange(len(word_counts)), passage_counts)
        self.start = (self.first_stride - stride_offsets[self.text]) * STRIDE

    def __len__(self) -> int:
        return len(self.text)

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a row of term IDs for each passage selected by ``indices``."""
        return self.strides.take(
            self.first_stride[indices, None] + np.arange(2), axis=0
        ).reshape(-1, PASSAGE_WORDS)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: per-term passage ``frequencies`` and a ``column`` mapping from each term to its ``basis`` row."""

    frequencies: np.ndarray
    column: np.ndarray
    basis: np.ndarray

    @cached_property
    def rarity(self) -> np.ndarray:
        """The smoothed, uncapped log inverse passage frequency of each term."""
        return np.log(
            (1 + self.frequencies[0]) / (1 + self.frequencies), dtype=np.float32
        )

    @cached_property
    def idf(self) -> np.ndarray:
        """The capped IDF weight of each term, with 0 for padding."""
        return np.append(
            np.float32(0),
            1 + np.minimum(self.rarity[1:], np.float32(-np.log(_RARE_TERM_FRACTION))),
        )

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the TF-IDF vector for each row of terms."""
        rows, term_ids, counts = term_counts(terms)
        return np.sqrt(
            np.bincount(rows, (counts * self.idf.take(term_ids)) ** 2), dtype=np.float32
        )

    def locate(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of terms to a unit vector in the latent space."""
        vectors = sum(
            self.basis[self.column[term_ids]] * self.idf[term_ids, None]
            for term_ids in terms.T
        )
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    def add_gram_product(self, total: np.ndarray, passages: Passages) -> None:
        """Add these passages' contribution to ``A^T A @ basis`` to ``total``. The rows of A are L2-normalised."""
        columns = self.column.take(passages.strides).ravel()
        positions = np.flatnonzero(columns < COLUMNS)
        strides = positions // STRIDE
        columns = columns[positions]
        weights = self.idf.take(passages.strides.take(positions))
        by_stride = np.zeros((len(passages.strides), self.basis.shape[1]), np.float32)
        _add_sparse_product(by_stride, strides, self.basis, columns, weights)
        projected = (by_stride[:-1] + by_stride[1:]).take(passages.first_stride, axis=0)

        by_stride[:] = 0
        by_stride[passages.first_stride] = (
            projected / self.norms(passages.terms())[:, None] ** 2
        )
        by_stride[1:] += by_stride[:-1]
        order = np.argsort(columns, kind="stable")
        _add_sparse_product(
            total, columns[order], by_stride, strides[order], weights[order]
        )


class Neighbours(NamedTuple):
    """Matching pairs of ``passage`` and ``query`` indices, with their ``cosine`` similarity in the latent space."""

    passage: np.ndarray
    query: np.ndarray
    cosine: np.ndarray


class InvertedIndex(NamedTuple):
    """Query passages indexed by their most selective terms. Term t's postings are ``queries[offsets[t]:offsets[t + 1]]``.

    A passage is compared with a query only if it contains at least ``needed`` of that query's indexed terms.
    """

    offsets: np.ndarray
    queries: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, space: LatentSpace, queries: Passages) -> InvertedIndex:
        """Index each query by the rarer half of each group of consecutive words, so any span of it can be matched.

        Terms absent from the corpus match nothing and stop words match too much, so both are skipped. A word may be
        common only because its source text has leaked widely, so it is a stop word only if more than two query texts
        use it. A query made up of stop words is still indexed by its rarest terms.
        """
        terms = queries.terms()
        query_counts = np.bincount(
            np.unique(queries.text[:, None] * TERMS + terms) % TERMS, minlength=TERMS
        )
        is_stop_word = _is_common(space.frequencies) & (query_counts > 2)
        frequencies = np.where(terms > 0, space.frequencies[terms], 0)
        sort_keys = np.where(frequencies > 0, frequencies, np.inf)

        def rank_within_groups(words: int) -> np.ndarray:
            return (
                sort_keys.reshape(-1, words)
                .argsort(kind="stable")
                .argsort()
                .reshape(terms.shape)
            )

        is_indexed = (
            (2 * rank_within_groups(_CELL_GROUP_SIZE) < _CELL_GROUP_SIZE)
            & ~is_stop_word[terms]
            & (frequencies > 0)
        )
        is_indexed |= (rank_within_groups(PASSAGE_WORDS) < _CELL_GROUP_SIZE // 2) & (
            frequencies > 0
        )
        entries = np.unique(
            terms[is_indexed].astype(np.int64) << 32 | np.nonzero(is_indexed)[0]
        )
        postings = (entries & 0xFFFFFFFF).astype(np.int32)
        min_matches = np.where(
            np.bincount(postings, minlength=len(queries)) > 2, 2, 1
        ).astype(np.int8)
        return cls(
            lengths_to_offsets(np.bincount(entries >> 32, minlength=TERMS)).astype(
                np.int32
            ),
            postings,
            min_matches,
        )

    def probe(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of ``terms`` row indices and query indices in bounded batches."""
        positions = np.flatnonzero((self.offsets[1:] > self.offsets[:-1]).take(terms))
        probe_keys = np.sort(positions // PASSAGE_WORDS * TERMS + terms.take(positions))
        rows, term_ids = np.divmod(probe_keys[run_offsets(probe_keys)[:-1]], TERMS)
        starts = self.offsets[term_ids]
        sizes = self.offsets[term_ids + 1] - self.offsets[term_ids]
        for chunk in slice_by_weight(
            np.bincount(rows, sizes).astype(np.int64), _PROBE_BATCH_SIZE
        ):
            span = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
            hits = (
                np.repeat(rows[span], sizes[span]) << 32
                | self.queries[concat_ranges(starts[span], sizes[span])]
            )
            pairs, hit_counts = np.unique(hits, return_counts=True)
            pairs = pairs[hit_counts >= self.needed[pairs & 0xFFFFFFFF]]
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                yield np.divmod(pairs[start : start + _PAIR_BATCH_SIZE], 1 << 32)


def cosine_search(
    space: LatentSpace,
    queries: Passages,
    index: InvertedIndex,
    passages: Passages,
    min_cosine: float,
) -> Iterator[Neighbours]:
    """Yield the candidate passage-query pairs from ``index`` that are similar in the latent space."""
    terms = passages.terms()
    for passage_ids, query_ids in index.probe(terms):
        cosine, is_match = score_pairs(
            space, terms[passage_ids], queries.terms(query_ids), min_cosine
        )
        yield Neighbours(passage_ids[is_match], query_ids[is_match], cosine[is_match])


def score_pairs(
    space: LatentSpace,
    passage_terms: np.ndarray,
    query_terms: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, ...]:
    """Return the row-wise latent cosine similarity of passages and queries, and whether each pair is a match.

    A short query covers only a small part of a passage that contains it, so its threshold is scaled down. The threshold
    is waived if all query terms are present. Low-rank projection also makes passages look similar when they only share
    a topic, so their TF-IDF cosine must reach half the threshold.
    """
    passage_norms = space.norms(passage_terms)
    query_norms = space.norms(query_terms)
    threshold = min_cosine * np.minimum(query_norms / passage_norms, 1)
    counts = sum(
        (term_ids[:, None] == query_terms).view(np.int8) for term_ids in passage_terms.T
    )
    has_lexical_overlap = (
        2 * (counts * space.idf[query_terms] ** 2).sum(axis=1)
        >= threshold * passage_norms * query_norms
    )
    cosine = np.zeros(len(passage_terms))
    cosine[has_lexical_overlap] = (
        space.locate(passage_terms[has_lexical_overlap])
        * space.locate(query_terms[has_lexical_overlap])
    ).sum(axis=1)
    return np.minimum(cosine, 1), (cosine >= threshold) | (
        (counts > 0) | (query_terms == 0)
    ).all(axis=1)


def term_counts(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert rows of terms to a sparse count matrix in COO format: row indices, term IDs and counts."""
    sorted_terms = np.sort(terms).ravel()
    is_boundary = np.empty(terms.size + 1, bool)
    np.not_equal(sorted_terms[1:], sorted_terms[:-1], out=is_boundary[1:-1])
    is_boundary[::PASSAGE_WORDS] = True
    offsets = np.flatnonzero(is_boundary)
    return (
        offsets[:-1] // PASSAGE_WORDS,
        sorted_terms.take(offsets[:-1]),
        offsets[1:] - offsets[:-1],
    )


def passage_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the passages containing each term. Index 0 (padding) holds the total number of passages."""

    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        passages = Passages(tokenize(texts))
        terms = term_counts(passages.terms())[1]
        np.add.at(total, terms[terms > 0], 1.0)
        total[0] += len(passages)

    return sum_over_texts(docs, accumulate, (TERMS,))


def compute_randomized_svd(
    docs: DataFrame, rank: int, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Compute the top ``rank`` right singular vectors of the passage-term matrix, excluding common terms.

    Scans the corpus twice, plus once per power iteration.
    """
    frequencies = passage_frequencies(docs).astype(np.float32)
    is_common = _is_common(frequencies)
    term_to_column = (np.arange(TERMS) % (COLUMNS // 2)).astype(np.uint16)
    term_to_column[
        np.argsort(-frequencies * ~is_common, kind="stable")[: COLUMNS // 2]
    ] = np.arange(COLUMNS // 2, COLUMNS)
    # Give common terms column indices outside the matrix. Passages are short, so only a few terms can be common.
    term_to_column[is_common] = COLUMNS + np.arange(is_common.sum())

    sketch = np.random.default_rng(seed).standard_normal(
        (COLUMNS, rank + _OVERSAMPLING)
    )
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(sketch).Q
        sketch = _gram_product(
            docs,
            LatentSpace(
                frequencies,
                term_to_column,
                np.ascontiguousarray(test_matrix, np.float32),
            ),
        )
    return LatentSpace(
        frequencies,
        term_to_column,
        _singular_vectors(test_matrix, sketch)[:, :rank].astype(np.float32),
    )


def fit_latent_space(
    docs: DataFrame, rank: int, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Run ``compute_randomized_svd`` and normalise each term vector, so terms are weighted by IDF alone.

    Words used in similar contexts get similar vectors. Common and unseen words have no co-occurrence data and get
    random vectors. The space is fitted on the corpus alone, and its size does not scale with the corpus.
    """
    space = compute_randomized_svd(docs, rank, power_iterations, seed)
    term_vectors = np.random.default_rng(seed).standard_normal(
        (int(space.column.max()) + 1, rank), np.float32
    )
    fitted_rows = np.flatnonzero(np.linalg.norm(space.basis, axis=1) > 1e-6)
    term_vectors[fitted_rows] = np.pad(
        space.basis[fitted_rows], [(0, 0), (0, rank - space.basis.shape[1])]
    )
    return replace(
        space, basis=term_vectors / np.linalg.norm(term_vectors, axis=1, keepdims=True)
    )


def _is_common(frequencies: np.ndarray) -> np.ndarray:
    """Return a boolean mask of common terms. Padding counts as common."""
    return np.append(
        True,
        frequencies[1:]
        > max(_COMMON_TERM_FRACTION * frequencies[0], _COMMON_TERM_MIN_PASSAGES),
    )


def _singular_vectors(test_matrix: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the right singular vectors of A in descending order of singular value.

    ``test_matrix`` must be orthonormal, and ``sketch`` is ``A^T A @ test_matrix``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    return np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    ).U


def _add_sparse_product(
    target: np.ndarray,
    target_rows: np.ndarray,
    source: np.ndarray,
    source_rows: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Accumulate the sparse-dense product ``target[target_rows] += weights * source[source_rows]``.

    ``target_rows`` must be sorted and may contain duplicates. Rows with the same entry count use a batched matmul.
    """
    offsets = run_offsets(target_rows)
    order = np.argsort(np.diff(offsets), kind="stable")
    starts = offsets[order]
    sizes = np.diff(offsets)[order]
    for group_start, group_end in pairwise(run_offsets(sizes).tolist()):
        step = -(-_CACHE_BLOCK_ROWS // sizes[group_start])
        for block_start in range(group_start, group_end, step):
            entries = starts[
                block_start : min(block_start + step, group_end), None
            ] + np.arange(sizes[group_start])
            target[target_rows[entries[:, 0]]] += (
                weights[entries][:, None] @ source.take(source_rows[entries], axis=0)
            )[:, 0]


def _gram_product(docs: DataFrame, space: LatentSpace) -> np.ndarray:
    broadcast_space = docs.sparkSession.sparkContext.broadcast(space)

    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        broadcast_space.value.add_gram_product(total, Passages(tokenize(texts)))

    product = sum_over_texts(docs, accumulate, space.basis.shape)
    broadcast_space.destroy()
    return product
