import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, prose, table, with_conflicting_columns
from trowel.llm.cluster import stored

# Synthetic benchmark item.
BENCHMARK_ITEM = prose("item", 30, per_line=30)
FOOTER = prose("footer", 8)


def write_folder(spark, data_dir, rows: list[tuple]) -> str:
    docs = with_conflicting_columns(
        table(spark, rows).selectExpr(
            "*", "BIGINT(length(text)) AS n_chars", "7 AS n_lines"
        )
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = table(
        spark,
        [(1, BENCHMARK_ITEM)],
        pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean = {
        doc_id: prose(doc_id, 100, ["ka", "or"][doc_id % 2]) for doc_id in range(120)
    }
    rows = [
        (n, text + f"\n{FOOTER}" * (n % 4 == 0), ["ka", "or"][n % 2], f"site {n % 7}")
        for n, text in clean.items()
    ]
    rows += [(200 + n, prose("mirrored"), "ka", f"site {n}") for n in range(7)]
    rows += [
        (300, prose("foreign", 80, "ру"), None, "site 0"),
        (301, f"{prose('host')} {BENCHMARK_ITEM}", "ka", None),
    ]
    data_dir = write_folder(spark, tmp_path, [*rows, rows[1], *EDGE_CASE_ROWS[:4]])

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, stored(stage(spark, docs, data_dir))
        assert docs.dtypes == stage_input.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    known_language_ids = sorted([1, *clean, *range(200, 207), 301])
    assert ids_by_stage == [
        known_language_ids,
        known_language_ids,
        [*clean, 200, 301],
        [*clean, 200],
    ]
    expected_texts = clean | {200: prose("mirrored")}
    assert {
        row.doc_id: (row.text, row.n_chars, row.n_lines) for row in docs.collect()
    } == {doc_id: (text, len(text), 7) for doc_id, text in expected_texts.items()}
    assert (
        sorted(row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect())
        == ids_by_stage[-1]
    )


def test_preserves_full_text_of_mirrored_article_and_long_document(spark, tmp_path):
    article = prose("article", 600)
    book = prose("book", 120_000)
    rows = [
        (n, prose(n, 100, ["ka", "or"][n % 2]), ["ka", "or"][n % 2], f"site {n % 7}")
        for n in range(60)
    ]
    rows += [
        (100 + n, f"Reposted by site {n}\n{article}", "ka", f"site {n}")
        for n in range(6)
    ] + [(200, book, "ka")]
    docs = table(spark, rows)
    data_dir = write_folder(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, stored(stage(spark, docs, data_dir))
    assert {
        row.doc_id: row.text for row in stage_input.filter("doc_id >= 100").collect()
    } == {100: rows[60][1], 200: book}
    assert docs.filter("doc_id = 200").count() > 30


def test_unlabeled_corpus_is_retained_with_warning(spark):
    with pytest.warns(UserWarning, match="none is dropped"):
        assert (
            corpus_pipeline.keep_known_languages(
                spark, table(spark, [(1, prose(1))]), ""
            ).count()
            == 1
        )


@pytest.mark.filterwarnings("ignore:No document has")
@pytest.mark.parametrize(
    ("stage", "rows_left"), [(0, 10), (1, 10), (2, 7), (3, 10), (4, 10)]
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, rows_left
):
    data_dir = write_folder(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert (
        len(corpus_pipeline.STAGES[stage][1](spark, docs, data_dir).collect())
        == rows_left
    )


@pytest.mark.filterwarnings("ignore:No document has")
def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
