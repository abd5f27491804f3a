"""Tests that multi-pass jobs cache their input in partitions of bounded size."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from casecast.catalog import get_jobs
from casecast.storage import workspace
from tests.support import to_sorted_rows, session_settings

ROW_GROUP_SIZE = 100


class CacheIntercepted(Exception):
    """Raised to stop a job at ``persist``. Its args hold the row count of each partition."""


@pytest.fixture(scope="module")
def divisible_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("divisible")
    for name in ("mask_survey", "model_runs"):
        shutil.copy(f"{small_dir}/{name}.parquet", data_dir)
    reports = pq.read_table(f"{small_dir}/case_reports.parquet")
    pq.write_table(
        reports, data_dir / "case_reports.parquet", row_group_size=ROW_GROUP_SIZE
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "training_losses",
        "feature_correlations",
    ],
)
def test_cached_partitions_are_bounded_by_split_size(
    spark, divisible_dir, monkeypatch, name
):
    def intercept_persist(df, *_):
        raise CacheIntercepted(
            *dict(df.groupBy(spark_partition_id()).count().collect()).values()
        )

    monkeypatch.setattr(workspace, "CACHED_SPLIT_BYTES", 8_000)
    monkeypatch.setattr(type(spark.range(0)), "persist", intercept_persist)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        with pytest.raises(CacheIntercepted) as exc_info:
            get_jobs()[name](spark, divisible_dir)
    assert max(exc_info.value.args) <= 2 * ROW_GROUP_SIZE


@pytest.mark.parametrize("n_partitions", [1, 20])
def test_repartitions_only_when_oversized_and_preserves_rows(
    spark, monkeypatch, n_partitions
):
    monkeypatch.setattr(workspace, "CACHED_PIECE_ROWS", ROW_GROUP_SIZE)
    input_df = spark.range(1000, numPartitions=n_partitions)
    with workspace.cached_in_pieces(input_df, "id") as cached_df:
        assert (cached_df is input_df) == (n_partitions == 20)
        partition_sizes = dict(
            cached_df.groupBy(spark_partition_id()).count().collect()
        )
        assert max(partition_sizes.values()) <= 2 * ROW_GROUP_SIZE
        assert to_sorted_rows(cached_df) == to_sorted_rows(input_df)


@pytest.mark.parametrize("chosen", [None, "1g", "64MB", "134217728", "1k"])
def test_caching_preserves_session_max_partition_bytes(spark, chosen):
    with session_settings(
        spark, {workspace.MAX_PARTITION_BYTES_KEY: chosen} if chosen else {}
    ):
        with workspace.cached_in_pieces(spark.range(5)) as df:
            assert df.is_cached
            assert spark.conf.get(workspace.MAX_PARTITION_BYTES_KEY, None) == chosen
    assert not df.is_cached
