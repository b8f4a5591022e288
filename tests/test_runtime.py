"""Tests for checkpointing, size-checked broadcasts and background tasks."""

from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation

from tests.compare import assert_same_rows, explain_plan
from trackbed import runtime
from trackbed.queries.ways import route_line_ways


def test_broadcasts_only_when_row_count_is_small(spark):
    left, right = spark.range(10), spark.range(10)
    assert "BroadcastHashJoin" in explain_plan(
        left.join(runtime.broadcast_if_small(right, 10), "id")
    )
    assert "Broadcast" not in explain_plan(
        left.join(runtime.broadcast_if_small(right, 10**9), "id")
    )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    observation_ready = Event()
    monkeypatch.setattr(
        Observation, "get", property(lambda _: observation_ready.wait())
    )
    monkeypatch.setattr(runtime, "_OBSERVATION_WAIT_SECONDS", 0.1)
    _, metrics = runtime.stage_with_metrics(spark.range(10), top="max(id)")
    observation_ready.set()
    assert vars(metrics) == {"count": 10, "top": 9}


def test_result_survives_loss_of_shuffle_output_and_cache(spark, odd, expected):
    result = route_line_ways(spark, odd.folder)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result.toArrow(), expected.route_line_ways())


def test_background_task_error_propagates_after_other_tasks_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), runtime.side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        submit(completed.append, "other")
    assert completed == ["other"]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert runtime.get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_temporary_stages_delete_only_their_own_checkpoints(spark):
    def get_checkpoint_path(df):
        return Path(
            df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
            .removeprefix("file:")
        )

    with runtime.passing_stages() as stage_temporary:
        temporary_df = stage_temporary(spark.range(5))
        persistent_df = runtime.stage(temporary_df.selectExpr("id + 1 AS id"))
        assert get_checkpoint_path(temporary_df).exists()
    assert not get_checkpoint_path(temporary_df).exists() and persistent_df.count() == 5
