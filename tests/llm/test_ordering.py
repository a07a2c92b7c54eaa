from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm import ordering
from cabstand.llm.ordering import partition_by_doc_id
from tests.llm.corpus import documents, sort_by_id_and_hash
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("max_blocks", "rows_per_block"), [(100, 10), (4, 26)])
def test_blocks_are_contiguous_balanced_and_limited_to_max_blocks(
    spark, monkeypatch, max_blocks, rows_per_block
):
    monkeypatch.setattr(ordering, "MAX_BLOCKS", max_blocks)
    blocks = partition_by_doc_id(
        documents(spark, [(i**5, "x" * 84) for i in range(100)]), block_bytes=1000
    )
    block_ids = [block for _, block in collect_sorted_rows(blocks, "doc_id", "block")]
    assert (
        block_ids == sorted(block_ids)
        and block_ids.count(0) == rows_per_block
        and block_ids[-1] < max_blocks
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_skewed_ids_and_duplicate_rows_are_split_evenly_across_blocks(
    spark, partitions
):
    rows = [(doc_id, f"{i:084}") for i in range(1000) for doc_id in (i, 500, None)]
    rows += [(7, "x" * 84)] * 5000 + [(None, "y" * 84)] * 999 + [(2**63 - 1, "z" * 84)]
    blocks = partition_by_doc_id(documents(spark, rows, partitions), block_bytes=30_000)
    partitioned_rows = blocks.withColumn("task", F.spark_partition_id()).collect()
    assert [(row.doc_id, row.text) for row in partitioned_rows] == sort_by_id_and_hash(
        rows
    )
    assert Counter((row.task, row.block) for row in partitioned_rows) == {
        (block, block): 300 for block in range(30)
    }
