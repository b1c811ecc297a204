import pyarrow.parquet as pq
import pytest

from riskloom.cli import main


def test_passes_options_to_job_and_saves_result(spark, small_data, tmp_path):
    assert (
        main(
            [
                "canary_guardrails",
                small_data,
                "--out-dir",
                str(tmp_path),
                "--max-alert-ratio",
                "1e9",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "results" / "canary_guardrails").num_rows > 0
    assert (
        main(
            [
                "canary_guardrails",
                small_data,
                "--out-dir",
                str(tmp_path),
                "--max-alert-ratio",
                "1",
            ]
        )
        == 1
    )


def test_failed_quality_gate_writes_report_before_exiting(spark, tiny_data, tmp_path):
    assert (
        main(
            [
                "validate_profiles",
                tiny_data,
                "--out-dir",
                str(tmp_path),
                "--profile",
                "credit",
            ]
        )
        == 1
    )
    assert [
        path.parts[-3] for path in tmp_path.glob("*/validation_report/_SUCCESS")
    ] == ["credit"]


def test_invalid_options_and_inputs_use_distinct_exit_code(
    spark, tiny_data, tmp_path, caplog
):
    assert main(["train_all_profiles", tiny_data, "--profile", "cards"]) == 2
    assert "unknown profile" in caplog.text
    assert main(["drift_ks", str(tmp_path)]) == 2


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "full_training_run" in capsys.readouterr().out
