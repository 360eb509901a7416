"""Spark reuses its Python workers, so what one operator leaves in them adds to the needs of the next."""

import gc
import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose, table
from trowel.llm.cluster import map_batches, map_groups, per_text
from trowel.llm.decontamination import find_leaks
from trowel.llm.packing import tokenize_and_split
from trowel.llm.tokens import tokenizer_file


def get_live_worker_classes(spark, module):
    """The classes of ``module`` that have instances in the workers while these run another job."""

    def look(batches):
        list(batches)
        yield {
            "name": [
                kind.__name__
                for kind in set(map(type, gc.get_objects()))
                if kind.__module__ == module
            ]
        }

    tasks = 4 * spark.sparkContext.defaultParallelism
    return {
        row.name
        for row in map_batches(
            spark.range(tasks, numPartitions=tasks), look, "name string"
        ).collect()
    }


def test_workers_let_go_of_the_tokenizer_after_its_job(spark):
    docs = table(spark, [(number, prose(number)) for number in range(8)])
    assert len(tokenize_and_split(docs, tokenizer_file()).collect()) == 8
    assert get_live_worker_classes(spark, "trowel.llm.tokens") == set()


def test_workers_let_go_of_the_benchmark_after_the_search(spark):
    docs = table(spark, [(number, prose(number)) for number in range(8)])
    benchmark = docs.filter("doc_id = 3").selectExpr("doc_id AS item_id", "text")
    assert [row.doc_id for row in find_leaks(docs, benchmark).collect()] == [3]
    assert get_live_worker_classes(spark, "trowel.llm.decontamination") == set()


@pytest.mark.parametrize("helper", ["map_batches", "map_groups", "per_text"])
def test_a_worker_gives_back_the_memory_that_its_task_freed(spark, helper):
    def resident_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    def work():
        blocks = [(np.ones(8192), pa.repeat(1, 8192)) for _ in range(1600)]
        # These 100 MB of each allocator lie between blocks that stay in use, as they would after real work.
        sys.blocks_in_use = blocks[::100]
        return {"pid": os.getpid(), "peak": resident_mb(os.getpid())}

    def as_columns(rows):
        list(rows)
        return {name: [value] for name, value in work().items()}

    rows = spark.range(1, numPartitions=1).selectExpr("id", "STRING(id) AS text")
    schema = "pid long, peak long"
    jobs = {
        "map_batches": map_batches(rows, lambda batches: [as_columns(batches)], schema),
        "map_groups": map_groups(rows, ["id"], lambda key, group: [work()], schema),
        "per_text": rows.select(
            per_text(spark, as_columns, schema).alias("found")
        ).select("found.*"),
    }
    [(pid, peak)] = jobs[helper].collect()
    assert resident_mb(pid) < peak - 150
