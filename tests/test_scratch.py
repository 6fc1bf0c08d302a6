"""Tests that intermediate data is written to shared storage and jobs clean up only their own data."""

from types import SimpleNamespace

import pytest

from forgepulse.reports.queries import event_types
from forgepulse.scratch import frees_scratch, materialize, scratch_scope, shared_folder


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr("forgepulse.scratch.shared_folder", lambda _: str(tmp_path))
    return tmp_path


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_read_only_job_does_not_require_shared_folder(spark, data_root, monkeypatch):
    monkeypatch.setattr("forgepulse.dataset.scratch_folder", None)
    assert event_types(spark, f"{data_root}/sf0.001").count() > 0


def test_scratch_scope_cleans_up_only_its_own_data_on_failure(spark, shared):
    (shared / "someone else's").touch()
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        assert materialize(spark.range(3)).count() == 3
        assert list(shared.rglob("*.parquet"))
        raise ZeroDivisionError
    assert [path.name for path in shared.iterdir()] == ["someone else's"]


def test_result_is_readable_after_intermediate_data_cleanup(spark, shared):
    @frees_scratch
    def double_ids(df):
        return materialize(df).selectExpr("id * 2 AS id")

    with scratch_scope(spark):
        result = double_ids(spark.range(3, numPartitions=1))
        assert len(list(shared.rglob("*.parquet"))) == 1
        assert sorted(row.id for row in result.collect()) == [0, 2, 4]
