"""Tests that tasks stay balanced and estimates are unaffected by data skew or partitioning."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit, sin, when

from casecast.llm.robust import fit_mcd
from casecast.llm.shards import ShardKeys, Shards
from casecast.llm.tasks import join_aggregate
from tests.support import assert_same_rows, get_physical_plan, session_settings


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_each_task_processes_one_shard_with_its_totals(spark):
    shards = Shards(
        spark.range(4_000).selectExpr("id AS doc_id", "repeat('a ', 200) AS text")
    )
    ones = np.ones(1, np.uint64)
    totals = shards.totals(
        shards.send(lambda shard: ShardKeys(ones, ones, ones * len(shard))), np.int64
    )

    def get_task_totals(_, shard_totals):
        return {"task": [TaskContext.get().partitionId()], "total": shard_totals.counts}

    result_df = shards.apply(get_task_totals, "task int, total long", totals)
    assert_same_rows(result_df, [(task, 4_000) for task in range(8)])


def test_mcd_estimates_are_robust_to_outliers_and_partitioning(spark):
    x0_with_outliers = when(col("id") % 4 == 0, 50.0).otherwise(sin("id"))
    columns = [
        lit(0).alias("group"),
        x0_with_outliers.alias("x0"),
        expr("3 + sin(2 * id) AS x1"),
    ]
    single_partition, multi_partition = (
        fit_mcd(
            spark.range(0, 2_000, 1, n_partitions).select(*columns), [0.5, 0.5]
        ).collect()
        for n_partitions in (1, 7)
    )
    assert_same_rows(multi_partition, single_partition)
    assert (single_partition[0].m0, single_partition[0].m1) == pytest.approx(
        (0, 3), abs=0.3
    )
