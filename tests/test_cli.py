"""Tests for CLI exit codes and output."""

import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from submart.cli import main
from submart.queries import QUERIES
from submart.sources.csv_folders import write_csv_folders
from submart.sources.raw import read_raw
from tests.small_business import AS_OF, with_extra_rows
from tests.sources import write_source

REPOSITORY = Path(__file__).parent.parent


@pytest.fixture
def warehouse(spark, target) -> list[str]:
    """Return the CLI options for a new warehouse in the test Spark session."""
    return ["--target", target, "--schema", f"dwh_{uuid.uuid4().hex}"]


@pytest.fixture
def faulty_source(tmp_path) -> str:
    # The signup date is intentionally invalid.
    return write_source(
        tmp_path / "source",
        **with_extra_rows(raw_customers=[("K4", "Fern", None, "soon")]),
    )


def test_failed_check_is_reported_with_zero_exit_code(small_source, warehouse, capsys):
    assert (
        main(
            [
                "rebuild-and-check",
                "--source",
                small_source,
                *warehouse,
                "--as-of",
                str(AS_OF),
                "--probe",
                "B",
            ]
        )
        == 0
    )
    report = capsys.readouterr().out.splitlines()
    assert len(report) == 7
    assert report[-1] == "OVERALL | FAIL | 5 of 6 checks passed"


def test_failed_rebuild_skips_checks(faulty_source, warehouse, capsys):
    assert main(["rebuild-and-check", "--source", faulty_source, *warehouse]) == 1
    assert capsys.readouterr().out == ""


def test_missing_source_or_warehouse_is_logged(tmp_path, warehouse, caplog):
    assert main(["reload", "--source", str(tmp_path / "nowhere"), *warehouse]) == 1
    assert "nowhere/raw_customers.parquet" in caplog.text
    assert main(["check", *warehouse]) == 1
    assert "No warehouse has been loaded" in caplog.text


def test_failed_load_exits_with_error(faulty_source, target):
    command = [
        "-m",
        "submart",
        "--master",
        "local[2]",
        "reload",
        "--source",
        faulty_source,
        "--target",
        target,
    ]
    process = subprocess.run(
        [sys.executable, *command],
        cwd=REPOSITORY,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "bad_date in customers.signup_date: 'soon'" in process.stderr
    assert not Path(target).exists()


def test_load_from_csv_then_list_and_look_up(
    spark, small_source, tmp_path, warehouse, capsys, caplog
):
    write_csv_folders(read_raw(spark, small_source), str(tmp_path / "csv"))
    assert (
        main(
            ["reload", "--source", str(tmp_path / "csv"), "--format", "csv", *warehouse]
        )
        == 0
    )
    assert "spark.sql.catalogImplementation=hive" in caplog.text
    query = f"SELECT max(subscription_duration_days) FROM {warehouse[-1]}.dm_sales_performance"
    assert main(["open", *warehouse, "--today", "2035-02-03", "--sql", query]) == 0
    assert "|3652 " in capsys.readouterr().out
    assert main(["audit", *warehouse]) == 0
    assert "FAIL" not in capsys.readouterr().out
    assert (
        main(
            [
                "list",
                "dm_sales_performance",
                *warehouse,
                "--output",
                str(tmp_path / "mart"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "mart")["sub_id"].to_pylist() == list("ABCDEF")
    assert main(["look-up", "payment_date", "tx_date = '2025-02-03'", *warehouse]) == 0
    assert "pay-99" in capsys.readouterr().out


def test_reads_job_output_tables(spark, faulty_source, target, capsys, caplog):
    assert (
        main(
            [
                "run",
                "reload_with_quarantine",
                "--source",
                faulty_source,
                "--target",
                target,
            ]
        )
        == 0
    )
    assert main(["read", "customers_quarantine", "--target", target]) == 0
    assert "soon" in capsys.readouterr().out
    assert main(["read", "quarantine", "--target", target]) == 1
    assert "customers_quarantine" in caplog.text


def test_runs_query_by_name_and_rejects_unsupported_options(
    spark, small_source, capsys
):
    assert (
        main(["run", "mrr_monthly", "--source", small_source, "--as-of", str(AS_OF)])
        == 0
    )
    assert "|2025-03-01 |258.8433|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "mrr_monthly", "--source", small_source, "--every", "1 minute"])


def test_every_query_has_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert main(["queries", "mrr_monthly"]) == 0
    assert capsys.readouterr().out.startswith(descriptions["mrr_monthly"] + "\n\n")
