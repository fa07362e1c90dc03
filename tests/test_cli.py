"""Tests for the CLI, including a subprocess run with a Hive metastore."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tillstream
from tests import small_bank
from tests.support import assert_rows_equal, collect_rows
from tillstream import cli, jobs


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("command", "offered"),
    [("run", jobs.finite_jobs), ("follow", jobs.continuous_jobs)],
)
def test_every_job_supports_help(capsys, command, offered):
    parser = cli.build_parser()
    for args in [[], *([name] for name in offered())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, *args, "--help"])
    assert "all_reports" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(run, small_dir, tmp_path):
    output = tmp_path / "result"
    options = ["--as-of", "1993-02-11", "--max-idle-days", 30]
    run(
        "run", "dormant_accounts", "--data-dir", small_dir, *options, "--output", output
    )
    assert collect_rows(pq.read_table(output), "account_id", "idle_days") == [(10, 41)]


def test_follow_consumes_topic_from_starting_offset(run, small_dir, warehouse, capsys):
    topic_args = [
        "--topic-folder",
        small_dir,
        "--topic",
        "trans_messages",
        "--starting-offset",
        6,
    ]
    run(
        "follow",
        "report",
        "ops_totals",
        *topic_args,
        "--target",
        warehouse.root,
        "--drain",
        "--show-batches",
    )
    assert "batch_id" in capsys.readouterr().out
    assert collect_rows(
        warehouse.table("ops_totals"), "operation", "total", "batch_id"
    ) == [("deposit", 3.0, 0)]


def test_load_database_requires_database_url(run, tmp_path):
    with pytest.raises(SystemExit, match="database.url"):
        run("load-database", "--source", tmp_path)


def test_export_to_hive_text_tables(make_bank, tmp_path):
    labels = ["a|b", "", None, "\\N", "two\nlines", "back\\slash"]
    data_dir = make_bank(
        accounts=small_bank.DIMENSION_ROWS["accounts"],
        bank_clients=[
            (client_id, 1, "F", 30, label) for client_id, label in enumerate(labels)
        ],
        trans_messages=small_bank.MESSAGES,
    )
    session_args = [
        "--master",
        "local[2]",
        "--metastore",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    job_args = [
        "export_reports_delimited",
        "--data-dir",
        data_dir,
        "--catalog-database",
        "default",
        "--hive",
    ]
    subprocess.run(
        [
            sys.executable,
            "-m",
            "tillstream",
            *session_args,
            "run",
            *job_args,
            "--output",
            "result",
        ],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(tillstream.__file__).parents[1])},
        check=True,
        timeout=600,
    )
    exported = collect_rows(
        pq.read_table(tmp_path / "result"), "report", "age_levels", "measure"
    )
    means = [row[1:] for row in exported if row[0] == "trans_by_age_gender"]
    assert_rows_equal(means, [(label, 100) for label in labels])
    text = "".join(
        file.read_text()
        for file in (tmp_path / "spark-warehouse" / "monthly_trend").glob("part-*")
    )
    assert "2|3|17|false" in text.splitlines()
