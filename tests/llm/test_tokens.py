import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    sorted_rows,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from trowel.llm import queries, simple8b, tokens
from trowel.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from trowel.llm.token_files import read_token_files, read_token_range, write_token_files
from trowel.llm.tokens import Encoder, tokenizer_file

ROWS = [(number * 37 % 101, prose(number, 3 * number, "le")) for number in range(100)]
ROWS += [*EDGE_CASE_ROWS, (500, prose("long", 200_000))]


@cache
def library(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def ids_of(text: str | None) -> bytes:
    return np.array(
        [*library().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the remaining capacity of each bin after standard best-fit decreasing packing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(remaining, length)
        insort(
            remaining,
            (remaining.pop(best_fit) if best_fit < len(remaining) else capacity)
            - length,
        )
    return remaining


class TestEncoding:
    PARTS = st.sampled_from(
        [*" \n\t\r\v\f\x1c\x85\xa0'sİΣé́.7", "ll", "<|endoftext|>", "word"]
    )
    PARTS |= st.sampled_from(
        ["<|ENDOFTEXT|>", "WORD", "J\u030c", "!?"]
    ) | st.characters(codec="utf-8")

    @pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
    def test_ids_match_reference_tokenizer_regardless_of_cache_state(
        self, spark, monkeypatch, name
    ):
        monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
        encoder = Encoder(spark, tokenizer_file(name))

        @settings(deadline=None)
        @given(
            st.lists(
                st.none() | st.lists(self.PARTS, max_size=40).map("".join), min_size=1
            )
        )
        def assert_matches_reference(texts):
            [(_, ids, offsets)] = encoder.encode(
                [pa.record_batch({"text": pa.array(["cut off", *texts])})[1:]]
            )
            expected = [
                [*library(name).encode(text or "", add_special_tokens=False).ids, 1]
                for text in texts
            ]
            assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

        assert_matches_reference()

    def test_invalid_utf8_is_decoded_as_replacement_characters(self, spark):
        [piece] = tokenize_and_split(
            with_invalid_utf8(table(spark, []), 1), tokenizer_file()
        ).collect()
        assert piece.ids == ids_of("ka� ki�")


class TestSimple8b:
    @settings(deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 600)), max_size=12))
    def test_any_bit_width_round_trips_in_full_and_per_block(self, runs):
        rng = np.random.default_rng(0)
        parts = [
            [*rng.integers(1 << bits, size=size - 1), (1 << bits) - 1]
            for bits, size in runs
        ]
        ids = np.array([token_id for part in parts for token_id in part], np.uint32)
        words, escapes, word_offsets, escape_offsets = simple8b.encode(ids)
        assert np.array_equal(simple8b.decode(words, escapes), ids)
        blocks = zip(
            np.split(words, word_offsets[1:-1]), np.split(escapes, escape_offsets[1:-1])
        )
        for i, block in enumerate(blocks):
            assert np.array_equal(
                simple8b.decode(*block),
                ids[i * simple8b.IDS_PER_BLOCK :][: simple8b.IDS_PER_BLOCK],
            )

    @pytest.mark.parametrize("selector", range(2, 14))
    def test_each_bit_width_uses_matching_selector(self, selector):
        encoded = simple8b.encode(
            np.full(480, (1 << simple8b.SLOT_BITS[selector]) - 2, np.uint32)
        )
        assert (encoded.words[0] >> 60, len(encoded.words)) == (
            selector,
            -(-480 // simple8b.SLOTS[selector]),
        )

    def test_outlier_ids_are_escaped_without_increasing_bit_width(self):
        ids = np.where(np.arange(480) % 48 == 7, 2**32 - 1, 9).astype(np.uint32)
        encoded = simple8b.encode(ids)
        assert (len(encoded.words), encoded.escapes.tolist()) == (
            480 // 15,
            [2**32 - 1] * 10,
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        with_conflicting_columns(table(session, ROWS)), output_dir, tokenizer_file()
    )
    return output_dir


class TestTokenFiles:
    def test_documents_round_trip_in_order_across_shards(self, spark, folder):
        actual = read_token_files(spark, folder).orderBy("start").collect()
        assert len(list(Path(folder).glob("*.s8b"))) > 4
        expected = sorted_rows((row[0], ids_of(row[1])) for row in ROWS)
        assert sorted_rows((row.doc_id, row.ids) for row in actual) == expected
        assert [row.doc_id for row in actual] == [
            None,
            *sorted(row[0] for row in ROWS if row[0] is not None),
        ]
        assert [row.start + row.n_tokens for row in actual] == list(
            accumulate(len(row.ids) // 4 for row in actual)
        )

    def test_reads_arbitrary_token_ranges(self, spark, folder):
        all_ids = b"".join(
            row.ids
            for row in sorted(
                read_token_files(spark, folder).select("start", "ids").collect()
            )
        )
        for start, end in [
            (0, 1),
            (479, 20_001),
            (100_000, 100_961),
            (5, 5),
            (len(all_ids) // 4 - 3, 10**12),
        ]:
            chunks = sorted(read_token_range(spark, folder, start, end).collect())
            assert (
                b"".join(chunk.ids for chunk in chunks) == all_ids[4 * start : 4 * end]
            )

    def test_rejects_non_empty_output_directory(self, spark, folder):
        with pytest.raises(FileExistsError):
            write_token_files(table(spark, []), folder, tokenizer_file())

    def test_detects_corrupt_shard(self, spark, tmp_path):
        write_token_files(table(spark, ROWS[5:6]), str(tmp_path), tokenizer_file())
        [shard] = tmp_path.glob("*.s8b")
        shard.write_bytes(shard.read_bytes()[:45] + b"??" + shard.read_bytes()[47:])
        with pytest.raises(PythonException, match="damaged"):
            read_token_files(spark, str(tmp_path)).collect()

    def test_empty_input_round_trips(self, spark, tmp_path):
        write_token_files(table(spark, []), str(tmp_path), tokenizer_file())
        assert read_token_files(spark, str(tmp_path)).collect() == []

    def test_query_reports_document_offsets_and_checksums(self, spark, sample_dir):
        expected, start = [], 0
        for doc in (
            queries.read_table(spark, sample_dir, "documents")
            .orderBy("doc_id")
            .collect()
        ):
            expected.append(
                (
                    doc.doc_id,
                    start,
                    len(ids_of(doc.text)) // 4,
                    zlib.crc32(ids_of(doc.text)),
                )
            )
            start += expected[-1][2]
        assert sorted_rows(queries.token_files(spark, sample_dir)) == sorted_rows(
            expected
        )


class TestPacking:
    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.tuples(st.integers(1, 64), st.integers(1, 12))))
    def test_plan_matches_reference_best_fit_decreasing(self, runs):
        lengths = sorted(
            (length for length, count in runs for _ in range(count)), reverse=True
        )
        plan = plan_best_fit(Counter(lengths), 64)
        filled = Counter()
        for piece_index, length in enumerate(lengths):
            step = [step for step in plan if step.first_piece <= piece_index][-1]
            sequence, slot = divmod(piece_index - step.first_piece, step.each)
            assert (step.length, step.offset + slot * length) == (
                length,
                filled[step.first_sequence + sequence],
            )
            filled[step.first_sequence + sequence] += length
        assert sorted(filled) == list(range(len(filled)))
        assert sorted(
            64 - size for size in filled.values()
        ) == reference_best_fit_decreasing(lengths, 64)

    def test_plan_size_is_bounded_for_large_corpus(self):
        assert (
            len(
                plan_best_fit(
                    {length: 10**11 // length for length in range(1, 4097)}, 4096
                )
            )
            < 50_000
        )

    def test_open_sequences_selects_smallest_sufficient_capacity(self):
        sequences = OpenSequences(10)
        for remaining in (10, 3, 7):
            sequences.add(remaining, range(remaining, remaining + 1))
        assert [sequences.take_tightest(4) for _ in range(3)] == [
            (7, range(7, 8)),
            (10, range(10, 11)),
            None,
        ]

    def test_splits_only_long_documents_and_packs_every_token(self, spark):
        pieces_df = tokenize_and_split(
            with_conflicting_columns(table(spark, ROWS)), tokenizer_file(), capacity=256
        )
        packed_df = pack_pieces(pieces_df, capacity=256)
        actual = packed_df.collect()
        sequences = {
            row.sequence_id: row for row in assemble_sequences(packed_df).collect()
        }
        expected = [
            (row[0], start // 1024, start // 4, ids_of(row[1])[start : start + 1024])
            for row in ROWS
            for start in range(0, len(ids_of(row[1])), 1024)
        ]
        assert sorted_rows(
            (row.doc_id, row.piece, row.start, row.ids) for row in actual
        ) == sorted_rows(expected)
        assert all(
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
            for row in actual
        )
        remaining = sorted(
            256 - len(sequence.ids) // 4 for sequence in sequences.values()
        )
        assert remaining == reference_best_fit_decreasing(
            [row.length for row in actual], 256
        )

    def test_ties_are_packed_contiguously_and_independently_of_partitioning(
        self, spark
    ):
        pieces_df = with_conflicting_columns(
            spark.range(3000).selectExpr(
                "id", "IF(id % 3 = 0, 7, id % 50 + 1) AS length"
            )
        )
        first, second = (
            sorted(
                pack_pieces(df, 50)
                .select("sequence_id", "offset", "length", "id", "row")
                .collect()
            )
            for df in (
                pieces_df,
                pieces_df.repartition(5).selectExpr("*", "'stale' AS offset"),
            )
        )
        assert first == second
        for _, rows in groupby(first, lambda row: row.sequence_id):
            offsets, lengths = zip(*((row.offset, row.length) for row in rows))
            assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 50

    def test_invalid_lengths_get_null_sequence_id_and_offset(self, spark):
        pieces_df = spark.sql("SELECT explode(array(0, 50, 51, NULL)) AS length")
        assert sorted_rows(pack_pieces(pieces_df, 50)) == [
            (0, None, None),
            (50, 0, 0),
            (51, None, None),
            (None,) * 3,
        ]

    def test_empty_input_returns_no_rows(self, spark):
        assert (
            pack_pieces(
                tokenize_and_split(table(spark, []), tokenizer_file())
            ).collect()
            == []
        )

    def test_query_packs_with_minimal_unused_capacity(self, spark, sample_dir):
        actual = queries.best_fit_packing(spark, sample_dir).collect()
        texts = dict(
            queries.read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
        total_tokens = sum(len(ids_of(text)) // 4 for text in texts.values())
        for row in actual:
            assert (
                zlib.crc32(ids_of(texts[row.doc_id])[4 * row.start :][: 4 * row.length])
                == row.ids_crc32
            )
        assert sum(row.length for row in actual) == total_tokens
        assert len({row.sequence_id for row in actual}) <= total_tokens // 4096 + 2
