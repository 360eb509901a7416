"""Detect benchmark leakage by word-level alignment of a document span with a benchmark item."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from trowel.llm.characters import rolling_hashes
from trowel.llm.cluster import Columns
from trowel.llm.latent import PASSAGE_WORDS, LatentSpace, hashes_to_terms

_BLOCK_WORDS = 1 << 14


class BenchmarkItem(NamedTuple):
    """An item's hashed ``words`` and per-word weight (``worth``). The last ``answer_words`` words are its answer."""

    words: np.ndarray
    worth: float
    answer_words: int

    @classmethod
    def of(
        cls, words: np.ndarray, word_lengths: np.ndarray, answer_words: int = 0
    ) -> BenchmarkItem:
        """Build an item, halving the per-word weight if the mean word length is under 1.5 letters."""
        return cls(
            words, 1 if word_lengths.sum() >= 1.5 * len(words) else 0.5, answer_words
        )


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak classification and candidate retrieval.

    * A **copy** has a longest common subsequence (LCS) that covers ``copy_share`` of the item's words.
    * A **paraphrase** covers ``paraphrase_share`` of them, and ``answer_share`` of the answer. If the item has no
      explicit answer, its last quarter is used instead. That part may also be reworded, so matching
      ``paraphrase_share`` of its words or ``ending_share`` of their TF-IDF weight is sufficient.
    * An **excerpt** matches ``excerpt_words`` consecutive words.

    Small overlaps occur by chance, so a copy or paraphrase must also be *significant*. A match of ``sure_words``
    words qualifies. A shorter match must cover ``ending_share`` of the answer's weight, and either cover most of the
    item or be rare, with odds of ``rare_odds`` to one against. A verbatim match of the whole item is significant if it
    has at least ``sure_run`` words, makes up the entire document, or is unlikely to occur by chance in a corpus of
    this size. For items made of single-letter words, each word counts as half towards these word counts.
    """

    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.75
    ending_share: float = 0.25
    excerpt_words: int = 13
    sure_words: int = 11
    sure_run: int = 4
    rare_odds: float = 1e10
    rank: int = 96
    min_cosine: float = 0.25

    def judge(
        self, item: BenchmarkItem, span: np.ndarray, space: LatentSpace
    ) -> Columns | None:
        """Return the leak ``kind`` and match metrics for ``span``, or None if it does not leak ``item``."""
        item_words = item.words.tolist()
        span_words = span.tolist()
        match_mask = bytes(map(set(span_words).__contains__, item_words))
        min_matches = (
            1
            if bytes([True] * self.excerpt_words) in match_mask
            else self.paraphrase_share * len(item_words)
        )
        if (
            match_mask.count(True) < min_matches
            or (lcs_length := longest_common_subsequence_length(item_words, span_words))
            < min_matches
        ):
            return None

        answer = item.words[-(item.answer_words or math.ceil(len(item_words) / 4)) :]
        answer_overlap = longest_common_subsequence_length(
            answer.tolist(), span_words
        ) / len(answer)
        has_min_weight = (
            np.average(
                np.isin(answer, span), weights=space.idf[hashes_to_terms(answer)] ** 2
            )
            >= self.ending_share
        )
        if item.answer_words:
            has_answer = answer_overlap >= self.answer_share
        else:
            has_answer = answer_overlap >= self.paraphrase_share or bool(has_min_weight)

        overlap = lcs_length / len(item_words)
        longest_run = longest_common_run_length(item.words, span, most=lcs_length)
        if longest_run == len(item_words):
            is_significant = (
                longest_run * item.worth >= self.sure_run
                or longest_run == len(span_words)
                or _is_unlikely_by_chance(item.words, space)
            )
        else:
            is_significant = lcs_length * item.worth >= self.sure_words
            is_significant = (
                is_significant
                or has_answer
                and has_min_weight
                and self._few_will_do(lcs_length, item, span, space)
            )
        if is_significant and overlap >= self.copy_share:
            kind = "copy"
        elif is_significant and overlap >= self.paraphrase_share and has_answer:
            kind = "paraphrase"
        elif longest_run * item.worth >= self.excerpt_words:
            kind = "excerpt"
        else:
            return None
        return {
            "kind": kind,
            "overlap": overlap,
            "longest_run": longest_run,
            "has_answer": has_answer,
        }

    def _few_will_do(
        self, lcs_length: int, item: BenchmarkItem, span: np.ndarray, space: LatentSpace
    ) -> bool:
        """Check if a short match is significant: over two thirds of both ``sure_words`` and the item, or rare."""
        if 3 * lcs_length > 2 * max(self.sure_words / item.worth, len(item.words)):
            return True
        shared_terms = hashes_to_terms(np.intersect1d(item.words, span))
        return lcs_length * item.worth > self.sure_run and space.rarity[
            shared_terms
        ].sum() >= math.log(self.rare_odds)


def _is_unlikely_by_chance(words: np.ndarray, space: LatentSpace) -> bool:
    """Check whether word frequencies give this sequence under a 1% chance of occurring in a corpus of this size."""
    log_odds = space.rarity[hashes_to_terms(words)].sum() + (len(words) - 1) * math.log(
        PASSAGE_WORDS
    )
    return log_odds >= math.log(100 * (1 + space.frequencies[0]))


def longest_common_subsequence_length(
    first: Sequence[int], second: Sequence[int], block_words: int = _BLOCK_WORDS
) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs each DP row into one integer (Hyyrö, 2004).

    To bound memory use, a long ``first`` is processed in blocks, with carries propagated from each to the next.
    """
    length, carries = 0, [0] * len(second)
    for start in range(0, len(first), block_words):
        block = first[start : start + block_words]
        position_masks = {}
        for position, word in enumerate(block):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        row = full_mask = (1 << len(block)) - 1
        for step, word in enumerate(second):
            if (matches := position_masks.get(word, 0) & row) or carries[step]:
                total = row + matches + carries[step]
                row, carries[step] = (
                    total | (row - matches)
                ) & full_mask, total >> len(block)
        length += len(block) - row.bit_count()
    return length


def longest_common_run_length(
    first: Sequence[int], second: Sequence[int], most: float = math.inf
) -> int:
    """Return the longest common run length by binary search on rolling hashes. ``most`` is a known upper bound."""
    first, second = np.asarray(first, np.uint64), np.asarray(second, np.uint64)

    def has_no_common_run(length: int) -> bool:
        return set(rolling_hashes(first, length).tolist()).isdisjoint(
            rolling_hashes(second, length).tolist()
        )

    most = min(most, len(first), len(second))
    return (
        most
        if most and not has_no_common_run(most)
        else bisect_left(range(1, most), True, key=has_no_common_run)
    )
