"""Tests for checkpoint and scratch locations and for run date resolution."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.building import AS_OF
from tidegauge.defaults import RUN_DATE_VARIABLE, resolve_run_date
from tidegauge.plans.verdicts import overall_sentiment
from tidegauge.session import checkpoint, new_scratch_path, get_checkpoint_dir


def make_cluster_session_stub(**conf):
    """Stub the parts of a cluster session needed to resolve the checkpoint directory."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_cluster_session_stub(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session)
    second_path = new_scratch_path(session)
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/tidegauge-")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session_stub())


def test_checkpoints_are_reliable(spark):
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_run_date_is_required_from_argument_or_environment(
    spark, tiny_sample, monkeypatch
):
    monkeypatch.setenv(RUN_DATE_VARIABLE, "2024-05-06")
    assert (resolve_run_date(None), resolve_run_date(AS_OF)) == (
        date(2024, 5, 6),
        AS_OF,
    )
    monkeypatch.delenv(RUN_DATE_VARIABLE)
    with pytest.raises(ValueError, match="pass as_of"):
        overall_sentiment(spark, tiny_sample)
