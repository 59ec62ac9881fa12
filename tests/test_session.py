from types import SimpleNamespace

import pytest

from parcelhouse.session import cached, run_concurrently, new_temp_path


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a cluster SparkSession with only the attributes needed to choose a temp path."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_temp_paths_are_unique_and_in_shared_storage():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_temp_path(session, "trial")
    second = new_temp_path(session, "trial")
    assert first.startswith("hdfs:///shared/trial-") and first != second


def test_temp_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(fake_cluster_session({}), "trial")


def test_nested_cache_unpersists_only_on_outermost_exit(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_small_cached_batch_is_coalesced_without_changing_conf(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    original_conf = spark.conf.getAll
    with cached(spark.range(1000).selectExpr("id % 500").distinct()) as batch_df:
        assert batch_df.selectExpr("spark_partition_id()").distinct().count() == 1
        assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
