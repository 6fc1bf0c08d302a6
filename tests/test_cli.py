"""End-to-end CLI tests, from input files to published results."""

import gzip

import pytest

from forgepulse.cli import main
from forgepulse.plans import collection
from forgepulse.schema import STAGED_EVENT_SCHEMA
from forgepulse.sources.outputs import RunOutput
from forgepulse.sources.staging import StagingFolder
from tests.support import event, create_df, json_array, raw_event, staged_rows


@pytest.fixture
def command(spark, table, tmp_path, capsys):
    """Provide a CLI runner that fills in test paths and returns the exit code and stdout lines."""
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    lines = "\n".join(raw_event(id=event_id) for event_id in range(12))
    (archive_dir / "2024-04-29-15.json.gz").write_bytes(gzip.compress(lines.encode()))
    paths = {
        "--archive": archive_dir,
        "--table": table.path,
        "--output": tmp_path / "out",
    }

    def run_cli(command_line, *extra_args):
        args = [
            f"{arg}={paths[arg]}" if arg in paths else arg
            for arg in command_line.split()
        ]
        return (
            main([*args, *map(str, extra_args)], spark),
            capsys.readouterr().out.splitlines(),
        )

    return run_cli


def test_stages_can_run_individually(spark, command):
    _, [snapshot] = command(
        "collect single --archive --output --as-of 2024-04-30 --target 5"
    )
    assert command("process --table --output --snapshot", snapshot)[0] == 0
    _, [output_dir] = command(
        "analyze --table --output --reports package_comparison --packages widget"
    )
    assert (
        spark.read.parquet(f"{output_dir}/package_comparison").first().total_events == 5
    )


def test_run_prints_results(command):
    exit_code, stdout_lines = command("run --archive --table --output")
    assert exit_code == 0 and any("acme/widget" in line for line in stdout_lines)


def test_collect_fails_when_no_records_are_found(command):
    assert command("collect fallback --archive --output --as-of 2030-01-01") == (1, [])


def test_analyze_fails_without_table(command):
    assert command("analyze --table --output") == (1, [])


def test_rebuild_then_ingest(command, table, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/events_20240401_000000.json").write_text(
        json_array(raw_event(id="old"))
    )
    assert command("rebuild --table --output --snapshot", tmp_path / "saved")[0] == 0
    assert command("ingest --archive --table --state", tmp_path / "state")[0] == 0
    assert table.read().count() == 13


def test_ingest_loads_repaired_file_and_fold_removes_superseded_rows(
    command, table, tmp_path
):
    # Simulate a truncated download followed by the complete file.
    complete_file = gzip.compress(raw_event(id=3, type="repaired").encode())
    for content, expected_count in ((complete_file[:-9], 0), (complete_file, 1)):
        (tmp_path / "archive/2024-04-29-16.json.gz").write_bytes(content)
        assert command("ingest --archive --table --state", tmp_path / "state")[0] == 0
        assert table.read().filter("event_type = 'repaired'").count() == expected_count
    assert table.version().superseded and command("fold --table")[0] == 0
    assert not table.version().superseded and table.read().count() == 12


def test_staged_loads_update_event_table_and_live_table(
    spark, command, table, tmp_path
):
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    staging.land(
        create_df(
            spark, staged_rows([event()], [event(), event()]), STAGED_EVENT_SCHEMA
        )
    )
    table.append(create_df(spark, [event() for _ in range(8)]))
    path_args = ["--staging", staging.folder, "--state", tmp_path / "state"]
    _, stdout_lines = command("stream health --start-from", table.path, *path_args)
    assert any(
        line.replace(" ", "").startswith("|acme/widget|11|") for line in stdout_lines
    )
    assert command("backlog --table --staging", staging.folder)[0] == 0
    assert table.read().count() == 11


def test_training_publishes_model_scores_and_quality_metrics(spark, command, table):
    table.append(create_df(spark, [event(at="2024-03-15T00:00")]))
    _, [output_dir] = command("train churn --table --output --as-of 2024-04-30")
    output_names = RunOutput(spark, output_dir).names()
    assert output_names == ["churn_model.json", "churn_quality.json", "churn_scores"]


def test_query_result_is_saved_under_query_name(spark, command, data_root):
    _, [output_dir, *_] = command(
        "query weekday_pattern --output --data", f"{data_root}/sf0.001"
    )
    assert spark.read.parquet(f"{output_dir}/weekday_pattern").count() == 7


@pytest.mark.parametrize(
    ("arguments", "quota"),
    [("standard", 150_000), ("fast", 50_000), ("single --target 0", None)],
)
def test_each_collector_has_its_own_default_quota(
    command, monkeypatch, arguments, quota
):
    captured_quotas = []
    monkeypatch.setattr(
        collection, "fill_quota", lambda df, size: captured_quotas.append(size) or df
    )
    command(f"collect {arguments} --archive --output --as-of 2024-04-30")
    assert captured_quotas == [quota]


def test_load_fails_only_if_no_intact_file_has_a_valid_event(
    spark, table, tmp_path, capsys
):
    # Simulate a download that returned an error page.
    (tmp_path / "2024-04-29-4.json.gz").write_text("Bad Gateway")
    arguments = ["load", "--archive", str(tmp_path), "--table", table.path]
    arguments += ["--output", str(tmp_path / "output")]
    assert main(arguments, spark) == 1
    (tmp_path / "2024-04-29-5.json.gz").write_bytes(gzip.compress(raw_event().encode()))
    assert main(arguments, spark) == 0 and table.read().count() == 1
    assert "2024-04-29-4.json.gz|damaged" in capsys.readouterr().out
