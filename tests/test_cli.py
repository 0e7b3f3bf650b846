import pytest

from tests.support import assert_matches_reference_sql, assert_rows_equal
from tripflow.catalog import queries
from tripflow.cli import main
from tripflow.sources.datasets import load


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        queries()
    )


def test_load_logs_is_idempotent(spark, odd_dir, tmp_path):
    for options in (["--merge"], []):
        main(
            [
                "load-logs",
                str(tmp_path),
                "--logs",
                f"{odd_dir}/event_log.parquet",
                *options,
            ]
        )
    for table in ("jobs", "stages", "tasks", "executors"):
        assert_matches_reference_sql(
            load(spark, str(tmp_path), table), odd_dir, f"log_{table}"
        )
    quarantined = spark.read.parquet(str(tmp_path / "bad_lines.parquet")).drop("app_id")
    assert quarantined.count() > 0
    assert_rows_equal(
        quarantined, quarantined.intersect(load(spark, odd_dir, "event_log"))
    )


def test_compare_prints_stage_comparison_and_target_results(
    spark, odd_dir, odd_tables, capsys
):
    apps_with_tasks = {task["app_id"] for task in odd_tables["tasks"]}
    *_, after, before = [
        run["app_id"]
        for run in odd_tables["runs"]
        if run["end_ms"] and run["app_id"] in apps_with_tasks
    ]
    main(["compare", odd_dir, before, after])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "before_span_ms" in stdout and f"|{after}|{before}|" in stdout
    assert all(
        f"|{before}|{after}|{target}|" in stdout
        for target in ("spill", "skew", "shuffle", "write")
    )


@pytest.mark.parametrize("output", ["lake", "lake/", "."])
def test_run_rejects_output_that_would_overwrite_data_dir(spark, tmp_path, output):
    with pytest.raises(SystemExit, match="would destroy the data folder"):
        main(
            [
                "run",
                "run_overview",
                str(tmp_path / "lake"),
                "--output",
                f"{tmp_path}/{output}",
            ]
        )
