"""Tests for loading files into warehouse directories and a database, including reruns.

All file contents, including malformed lines, are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import small_bank
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_delivery,
    rows_moved,
    collect_rows,
    session_settings,
    read_table_rows,
)
from tillstream.plans.loading import merges
from tillstream.plans.reports.restatement import restate_reports
from tillstream.plans.reports.run_book import files_to_reports
from tillstream.schemas import ACCOUNTS, CLIENTS, DIMENSIONS, DISTRICTS, HISTORY
from tillstream.sources.csv_files import read_deliveries, scan_csv
from tillstream.sources.database import (
    PASSWORD_SETTING,
    URL_SETTING,
    USER_SETTING,
    Database,
)
from tillstream.sql_definitions import SqlDefinitions


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture
def source(tmp_path):
    """Write one valid delivery and one whose card references a missing disposition."""
    valid_files = {
        f"1/{name}": text for name, text in small_bank.DIMENSION_FILES.items()
    }
    invalid_files = {
        "2/district.csv": "A1;A2;A3\n4;Delta;East\n",
        "2/card.csv": "card_id,disp_id\n901,999\n",
    }
    return write_files(tmp_path / "source", valid_files | invalid_files)


def test_select_statement_quotes_columns_per_dialect(spark):
    # The JDBC URLs are dummy values.
    mysql = Database(
        spark, "jdbc:mysql://db.example/bank", table_names={"accounts": "account"}
    )
    assert (
        mysql.select_statement(ACCOUNTS, ["account_id", "dt"])
        == "SELECT `account_id`, `dt` FROM account"
    )
    assert (
        Database(spark, "jdbc:postgresql:bank").select_statement(ACCOUNTS, ["dt"])
        == 'SELECT "dt" FROM accounts'
    )


def test_restatement_regroups_corrected_transactions_without_double_counting(
    spark, make_bank, warehouse
):
    history = [{"trans_id": 1, "date": "010105", "amount": 10}] * 2 + [
        {"trans_id": 2, "date": "010205", "amount": 5}
    ]
    lines = ["trans_id,date,amount", "1,010405,1", "1,010305,7.5", "2,010205,"]
    data_dir = make_bank(
        trans_history=history, staged_lines=make_delivery(1, {"transaction.csv": lines})
    )
    columns = (
        "transaction_month",
        "status",
        "old_count",
        "new_count",
        "old_measure",
        "new_measure",
    )
    first_run, second_run = (
        collect_rows(
            restate_reports(spark, data_dir, warehouse).filter(
                "report = 'monthly_trend'"
            ),
            *columns,
        )
        for _ in range(2)
    )
    assert_rows_equal(
        first_run,
        [
            (1, "removed", 2, None, 20.0, None),
            (2, "kept", 1, 1, 5.0, None),
            (3, "added", None, 1, None, 7.5),
        ],
    )
    assert_rows_equal(
        second_run, [(2, "kept", 1, 1, None, None), (3, "kept", 1, 1, 7.5, 7.5)]
    )


def test_large_jdbc_read_is_partitioned_by_key_range(spark):
    database = Database.embedded(spark)
    database.create_if_absent(DISTRICTS)
    database.append(DISTRICTS.name, spark.range(-50_000, 50_001).toDF("district_id"))
    ids_df = database.read(DISTRICTS, ["district_id"])
    assert ids_df.rdd.getNumPartitions() == 2
    assert collect_rows(ids_df.selectExpr("count(*)", "sum(district_id)")) == [
        (100_001, 0)
    ]


def test_database_reads_session_settings_and_hides_password_in_repr(spark):
    # The JDBC URL and credentials are dummy values.
    settings = {
        URL_SETTING: "jdbc:mysql://db.example/bank",
        USER_SETTING: "loader",
        PASSWORD_SETTING: "not-real",
    }
    assert Database.from_settings(spark) is None
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    assert (database.url, database.properties) == (
        settings[URL_SETTING],
        {"user": "loader", "password": "not-real"},
    )
    assert "not-real" not in repr(database)


@pytest.mark.parametrize(
    ("job", "spec", "later_actions"),
    [
        (merges.merge_transaction_files, HISTORY, {"kept", "replaced"}),
        (merges.upsert_clients, CLIENTS, {"unchanged"}),
    ],
    ids=["history", "clients"],
)
def test_merge_is_idempotent(spark, odd_dir, warehouse, job, spec, later_actions):
    first_run_rows = collect_rows(job(spark, odd_dir, warehouse), *spec.columns)
    second_run_df = job(spark, odd_dir, warehouse)
    assert {
        action for (action,) in collect_rows(second_run_df, "action")
    } == later_actions
    assert_rows_equal(warehouse.read(spec), first_run_rows)
    assert not warehouse.table(f"{spec.name}_quarantine").isEmpty()


def test_initial_merge_scans_history_once_for_ids_and_once_for_rows(spark, make_bank):
    ids = [None, None, -1, 7, 7, 8, 8, 2**63 - 1, *range(100, 2_100)]
    lines = make_delivery(
        1, {"transaction.csv": ["trans_id,amount", "7,2", "7,3", "9,", ",4", "8,x"]}
    )
    data_dir = make_bank(
        trans_history=[{"trans_id": trans_id, "amount": 1} for trans_id in ids],
        staged_lines=lines,
    )
    with rows_moved(spark) as row_metrics:
        merged_df = merges.merge_transaction_files(spark, data_dir)
    assert row_metrics["read"] // len(ids) == 2
    unchanged_rows = [(trans_id, 1, "kept") for trans_id in ids if trans_id != 7]
    assert_rows_equal(
        collect_rows(merged_df, "trans_id", "amount", "action"),
        [(7, 3, "replaced"), (9, None, "inserted"), *unchanged_rows],
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [f"{number},é" if number % 7 else "" for number in range(1, 400)]
    input_dir = write_files(
        tmp_path / "2024",
        {"card.csv": "\n".join(lines[:5]), "12/card.csv": "\n".join(lines) + "\n"},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        staged_rows = collect_rows(
            read_deliveries(spark, input_dir), "delivery_id", "line_no", "line"
        )
    numbered_lines = list(enumerate(lines, start=1))
    assert_rows_equal(
        staged_rows,
        [(0, *line) for line in numbered_lines[:5]]
        + [(12, *line) for line in numbered_lines],
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "account.csv": small_bank.DIMENSION_FILES["account.csv"],
            "few.csv": "x;A1\na;7\n",
        },
    )
    assert_rows_equal(
        scan_csv(spark, f"{input_dir}/account.csv", ACCOUNTS),
        small_bank.DIMENSION_ROWS["accounts"],
    )
    assert_rows_equal(
        scan_csv(spark, f"{input_dir}/few.csv", DISTRICTS), [(7, None, None)]
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "header",
    ["Amount,amount,trans_id,amount", "x,amount,trans_id,AMOUNT", ",amount,trans_id,"],
)
def test_csv_scan_uses_first_exact_header_match(spark, tmp_path, header, multi_line):
    input_dir = write_files(tmp_path, {"a.csv": f"{header}\n1,12.50,7,3\n"})
    assert collect_rows(
        scan_csv(spark, input_dir, HISTORY, multi_line), "trans_id", "amount"
    ) == [(7, 12.5)]


def test_large_csv_file_is_split_into_partitions(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a.csv": "A1\n" + "".join(f"{district_id}\n" for district_id in range(1000))},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        districts_df = scan_csv(spark, input_dir, DISTRICTS)
        assert districts_df.rdd.getNumPartitions() == 4
        assert_rows_equal(
            collect_rows(districts_df, "district_id"),
            [(district_id,) for district_id in range(1000)],
        )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"a.csv": "A1\n12x\n"}, "unreadable district_id"),
        ({"a.csv": "A2;A3\na;b\n", "b.csv": "A3;A2\nb;a\n"}, "header"),
    ],
)
def test_csv_scan_raises_on_invalid_values_or_mismatched_headers(
    spark, tmp_path, files, complaint
):
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        scan_csv(spark, write_files(tmp_path, files), DISTRICTS).collect()


def test_files_to_reports_resumes_without_duplicates(
    spark, empty_dir, source, tmp_path, warehouse
):
    history_csv = "account_id,trans_id,date,operation,amount\n10,1,010105,deposit,30\n20,2,010207,,10.5\n"
    history_dir = write_files(tmp_path / "history", {"transaction.csv": history_csv})
    files_to_reports(spark, empty_dir, warehouse, source, history_dir)
    # Simulate the first run crashing after publishing but before writing its completion marker.
    next(Path(warehouse.root).glob("_progress/published/*/finished")).unlink()
    reports_df = files_to_reports(spark, empty_dir, warehouse, source, history_dir)
    assert collect_rows(
        reports_df.filter("report = 'yearly_trend'"), "transaction_count", "measure"
    ) == [(2, 40.5)]
    means = collect_rows(
        reports_df.filter("report = 'trans_by_age_gender'"), "age_levels", "measure"
    )
    assert_rows_equal(means, [("young", 70.5 / 3), ("senior", 30.0)])
    row_counts = {
        row["report"]: row["row_count"]
        for row in read_table_rows(warehouse.root, "report_row_counts")
    }
    assert row_counts == {
        "monthly_trend": 2,
        "yearly_trend": 1,
        "trans_by_age_gender": 2,
        "ops_totals": 2,
    }


def test_reports_share_single_scan_of_decoded_messages(spark, make_bank):
    transactions = [
        {
            "trans_id": 1,
            "account_id": 10,
            "date": "010105",
            "operation": "deposit",
            "amount": 30,
        },
        {
            "trans_id": 1,
            "account_id": 20,
            "date": "010231",
            "operation": "",
            "amount": 10.5,
        },
        {"trans_id": 2, "account_id": 20, "date": "990105", "operation": "fee"},
        {"operation": "NaN", "amount": -1},
        {},
    ] * 400
    data_dir = make_bank(**small_bank.DIMENSION_ROWS, trans_history=transactions)
    with rows_moved(spark) as row_metrics:
        reports_df = files_to_reports(spark, data_dir)
    # One scan each for publishing, decoding and aggregation.
    assert row_metrics["read"] // len(transactions) == 3
    assert_matches_sql(
        reports_df, data_dir, SqlDefinitions().statement("reports_after_load")
    )
