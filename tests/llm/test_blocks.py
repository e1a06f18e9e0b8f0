"""Tests that a skewed corpus is split into balanced partitions of bounded size."""

import pytest
from pyspark.sql import functions as F

from curbside.llm import blocks


def _bytes_per_task(spark):
    """Return the bytes per task for a 3 MB input where one hot key holds a third of the data."""
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "100 AS weight"
    )
    sharded_df = blocks.assign_shards(
        skewed_df, "key", F.xxhash64("id"), slice_bytes=1 << 20
    )
    assert sharded_df.filter("sliced != (key = -1)").isEmpty()
    return [
        weight
        for _, weight in sharded_df.groupBy(F.spark_partition_id())
        .sum("weight")
        .collect()
    ]


@pytest.mark.parametrize("task_bytes, tasks", [(blocks.TASK_BYTES, 8), (160_000, 19)])
def test_task_count_scales_with_data_and_hot_key_is_split(
    spark, monkeypatch, task_bytes, tasks
):
    monkeypatch.setattr(blocks, "TASK_BYTES", task_bytes)
    partition_sizes = _bytes_per_task(spark)
    assert len(partition_sizes) == tasks and sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 1_000_000
