"""Edge-case tests for each batch job, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

import pytest

from tests import small_bank
from tests.support import at, make_delivery, make_message, collect_rows
from tillstream.plans.analytics import (
    clients,
    distributions,
    districts,
    estimates,
    trends,
)
from tillstream.plans.ledger import balances, patterns, products
from tillstream.plans.loading import versions
from tillstream.plans.quality import tables, topic
from tillstream.plans.reports import logs


@pytest.fixture
def check(spark, make_bank):
    """Return a function that runs a job on input tables and compares selected columns with the expected rows."""

    def normalize(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 9)
        return value.isoformat() if type(value) is datetime.date else value

    def assert_job_output(job, columns, expected, **inputs):
        actual = collect_rows(job(spark, make_bank(**inputs)), *columns.split())
        assert Counter(tuple(map(normalize, r)) for r in actual) == Counter(
            tuple(map(normalize, r)) for r in expected
        )

    return assert_job_output


def debit(date="010101", amount=10, **fields):
    return {"account_id": 10, "date": date, "type": "debit", "amount": amount} | fields


def credit(date="010101", amount=10, **fields):
    return debit(date, amount, **fields) | {"type": "credit"}


def test_statements_carry_balance_forward_through_empty_month(check):
    history = [
        *[credit("010131", 100, balance=100)] * 2,
        debit("010301", 30, balance=70, trans_id=1),
        debit("010301", 5, balance=99),
    ]
    expected = [
        ("2001-01-01", 1, 100, 0, None, 100),
        ("2001-02-01", 0, 0, 0, 100, 100),
        ("2001-03-01", 2, 0, 35, 100, 70),
    ]
    columns = "month_start booking_count credits debits opening_balance closing_balance"
    check(balances.monthly_statements, columns, expected, trans_history=history)


def test_average_balance_is_day_weighted_in_leap_year_february(check):
    history = [debit("130", balance=58), debit("229", balance=0)]
    expected = [("2000-01-01", 2, 58, 58), ("2000-02-01", 29, 56, 0)]
    check(
        balances.average_daily_balance,
        "month_start days_counted average_balance lowest_balance",
        expected,
        trans_history=history,
    )


def test_one_cent_discrepancy_is_reported_as_single_balance_break(check):
    history = [
        credit(trans_id=1, balance=500),
        *[debit(trans_id=2, balance="490.01")] * 2,
        credit(trans_id=3, balance="500.01"),
    ]
    check(
        balances.balance_breaks,
        "trans_id expected_balance gap",
        [(2, 490, 0.01)],
        trans_history=history,
    )


def test_overdraft_episodes_end_at_zero_balance_and_ignore_intraday_overdrafts(check):
    entries = [
        ("010101", -5),
        ("010101", 1),
        ("010102", -1),
        ("010120", -7),
        ("010201", 0),
        ("010202", "-0.01"),
    ]
    history = [
        debit(date, trans_id=trans_id, balance=balance)
        for trans_id, (date, balance) in enumerate(entries)
    ]
    expected = [("2001-01-02", "2001-02-01", 30, -7), ("2001-02-02", None, None, -0.01)]
    check(
        balances.overdraft_episodes,
        "start_day recovered_on days_overdrawn lowest_balance",
        expected,
        trans_history=history,
    )


def test_account_is_dormant_after_181_idle_days(check):
    accounts = [
        (1, 1, None, "990101"),
        (2, 1, None, "990101"),
        (3, 1, None, "010703"),
        (4, 1, None, "010230"),
    ]
    history = [
        debit("010704", account_id=1),
        debit("010703", account_id=2, balance=8),
        debit("020101", account_id=2, balance=9),
    ]
    expected = [(2, "2001-07-03", 181, 8), (3, None, 181, None), (4, None, None, None)]
    check(
        balances.dormant_accounts,
        "account_id last_day idle_days last_balance",
        expected,
        accounts=accounts,
        trans_history=history,
    )


def test_recurring_payment_requires_three_consecutive_months(check):
    history = [
        debit(date, bank="AB", account="7")
        for date in ("1130", "1201", "1231", "1231", "010101", "010301", "010401")
    ]
    expected = [("2000-11-30", "2001-01-01", 3, 4)]
    check(
        patterns.recurring_payments,
        "first_day last_day month_count payment_count",
        expected,
        trans_history=history,
    )


def test_unusual_debit_exceeds_five_times_90_day_mean(check):
    history = [debit("010101", trans_id=trans_id) for trans_id in range(5)]
    history += [
        debit("010101", 10, account_id=2),
        debit("010401", 50),
        debit("010401", "50.01"),
        debit("010402", 9000),
    ]
    expected = [("2001-04-01", 50.01, 5, 10)]
    check(
        patterns.unusual_debits,
        "transaction_date amount baseline_count baseline_mean",
        expected,
        trans_history=history,
    )


def test_double_charge_requires_distinct_transaction_ids(check):
    history = [debit(trans_id=trans_id) for trans_id in (4, 4, 9, 6, None)] + [
        debit(amount=11, trans_id=20)
    ] * 2
    columns = "booking_count first_trans_id last_trans_id excess_amount"
    check(
        patterns.suspected_double_charges,
        columns,
        [(3, 4, 9, 20)],
        trans_history=history,
    )


def test_transfer_matches_credit_within_three_days(check):
    history = [
        debit(date, bank="OWN", account=" 20")
        for date in ("010129", "010130", "010202", "010203")
    ]
    history += [credit("010202", account_id=20, bank="OWN", account="10")]
    expected = [
        ("2001-01-29", None),
        ("2001-01-30", 3),
        ("2001-02-02", 0),
        ("2001-02-03", None),
    ]
    check(
        patterns.match_internal_transfers,
        "sent_on delay_days",
        expected,
        trans_history=history,
    )


def test_instalments_fall_due_at_month_ends_and_are_settled_oldest_first(check):
    history = [
        debit("010901", 100, k_symbol="loan"),
        *[debit("011231", 130, k_symbol="loan")] * 2,
        debit("020101", 999, k_symbol="loan"),
    ]
    expected = [
        ("2001-09-30", "2001-09-01", 0),
        ("2001-10-31", "2001-12-31", 0),
        ("2001-11-30", None, 70),
        ("2001-12-31", None, 100),
    ]
    loans = [(1, 10, "010831", 1200, 12, 100, "D")]
    check(
        products.loan_arrears,
        "due_day settled_on unpaid",
        expected,
        loans=loans,
        trans_history=history,
    )


def test_bad_rate_excludes_unrated_loans(check):
    loans = [
        (1, 10, "991231", 100, 1, 1, "A"),
        (2, 10, "990101", 50, 1, 1, "D"),
        (3, 10, "990101", None, 1, 1, "d"),
        (4, 99, "x", 7),
    ]
    expected = [("North", 1999, 3, 150, 50, 0.5), (None, None, 1, 7, 0, None)]
    columns = "region_name grant_year loan_count lent bad_amount bad_rate"
    check(
        products.loan_portfolio,
        columns,
        expected,
        **small_bank.DIMENSION_ROWS | {"loans": loans},
    )


def test_windows_before_and_after_card_issue_span_90_days(check):
    amounts = {
        "001231": 1,
        "010101": 2,
        "010331": 4,
        "010401": 8,
        "010629": 16,
        "010630": 32,
    }
    history = [
        debit(date, amount, operation="withdrawal") for date, amount in amounts.items()
    ]
    inputs = small_bank.DIMENSION_ROWS | {
        "cards": [(1, 100, "gold", "010401")],
        "trans_history": history,
    }
    check(
        products.card_issue_effect,
        "cash_before cash_after card_before card_after",
        [(6, 24, 0, 0)],
        **inputs,
    )


ACCOUNT_MOVE_TABLES = {
    "accounts": [(10, 1, None, None)],
    "staged_lines": [
        *make_delivery(1, {"account.csv": ["account_id;district_id", "10;1"]}, 100),
        *make_delivery(
            2,
            {"account.csv": ["account_id;district_id", "10;7", "10;2", "10;x", "20;"]},
            200,
        ),
    ],
}


def test_new_account_version_is_created_only_on_change(check):
    expected = [
        (10, 1, 1, None, at(200)),
        (10, 2, 2, at(200), None),
        (20, 1, None, at(200), None),
    ]
    check(
        versions.account_versions,
        "account_id version district_id valid_from valid_to",
        expected,
        **ACCOUNT_MOVE_TABLES,
    )


def test_district_change_takes_effect_at_delivery_time(check):
    events = [(10, 199.999999), (10, 200), (20, 199), (20, 200)]
    messages = [
        make_message(n, {"account_id": account, "amount": 2**n}, seconds)
        for n, (account, seconds) in enumerate(events)
    ]
    columns = "district_id transaction_amount moved_count"
    expected = [(1, 1, 1), (2, 2, 0), (None, 8, 0)]
    check(
        versions.district_totals_point_in_time,
        columns,
        expected,
        trans_messages=messages,
        **ACCOUNT_MOVE_TABLES,
    )


def test_foreign_key_check_allows_null_keys_and_references_to_orphan_rows(check):
    inputs = {
        "accounts": [(10, 5), (20, None)],
        "trans_history": [debit(), debit(account_id=None), *[debit(account_id=3)] * 2],
    }
    check(
        tables.check_foreign_keys,
        "child_table missing_key child_rows",
        [("accounts", 5, 1), ("trans_history", 3, 2)],
        **inputs,
    )


def test_quality_profile_counts_null_distinct_and_suspect_values(check):
    history = [
        debit("229", 0, bank=" A"),
        debit("010229", "0.01", bank="A", type="Debit"),
        debit(None, -1, bank=""),
    ]
    expected = [
        ("account_id", 0, 1, 3, 0),
        ("date", 1, 2, 1, 1),
        ("type", 0, 2, 2, 1),
        ("amount", 0, 3, 1, 2),
        ("bank", 0, 3, 1, 2),
    ]
    expected += [
        (name, 3, 0, 0, 0)
        for name in ("trans_id", "operation", "balance", "k_symbol", "account")
    ]
    columns = "column_name null_count distinct_count top_count suspect_count"
    check(tables.history_quality_profile, columns, expected, trans_history=history)


def test_reconciliation_flags_id_when_any_message_differs(check):
    history = [
        debit("000229", trans_id=1),
        debit("000229", 11, trans_id=1),
        debit(trans_id=2),
        debit(trans_id=3),
    ]
    payloads = [
        debit(229, trans_id=1),
        debit(trans_id=2),
        debit(amount=None, trans_id=2),
        debit(trans_id=4),
        debit(),
    ]
    expected = [
        (1, 2, 1, "matched"),
        (2, 1, 2, "differs"),
        (3, 1, 0, "unpublished"),
        (4, 0, 1, "unknown"),
    ]
    inputs = {
        "trans_history": history,
        "trans_messages": [make_message(*args) for args in enumerate(payloads)],
    }
    check(
        topic.reconcile_topic_with_history,
        "trans_id history_rows message_count status",
        expected,
        **inputs,
    )


def test_schema_drift_groups_by_exact_top_level_field_name_and_utc_date(check):
    messages = [
        make_message(1, '{"amount":null,"amount":1}', 0),
        make_message(2, {"Amount": {"bank": 1}}, 86_399),
        make_message(3, {"x": 1}, -1),
    ]
    expected = [
        ("2002-01-01", "amount", 1, 1, True),
        ("2002-01-01", "Amount", 1, 1, False),
        ("2001-12-31", "x", 1, 0, False),
    ]
    columns = "sent_on field_name message_count absent_count is_declared"
    check(
        topic.payload_schema_drift,
        columns,
        expected,
        trans_messages=[*messages, make_message(4, "{broken")],
    )


def test_lateness_thresholds_are_exclusive(check):
    messages = [
        make_message(10 * n, None, seconds)
        for n, seconds in enumerate([3600, 3590, 3589.999999, 3000, 0])
    ]
    columns = "hour_start message_count over_10_seconds over_10_minutes over_1_hour max_lateness_micros"
    check(
        topic.late_message_audit,
        columns,
        [(at(0), 4, 3, 1, 0, 3_600_000_000), (at(3600), 1, 0, 0, 0, 0)],
        trans_messages=messages[::-1],
    )


def test_year_to_date_resets_and_ratio_is_null_after_empty_month(check):
    history = [debit("001231", 10), debit("010101", 5), debit("010301", 2)]
    expected = [
        ("2000-12-01", 10, None),
        ("2001-01-01", 5, 0.5),
        ("2001-02-01", 5, 0),
        ("2001-03-01", 7, None),
    ]
    check(
        trends.calendar_month_trend,
        "month_start year_to_date month_ratio",
        expected,
        trans_history=history,
    )


def test_bank_codes_are_normalized_before_netting(check):
    history = [
        *[credit(bank=" ab")] * 2,
        debit(amount=3, bank="AB"),
        debit("010501", 9, bank="Ab "),
        debit(bank="own"),
        debit(bank=" "),
    ]
    expected = [("AB", "2001-01-01", 2, 7, 7), ("AB", "2001-05-01", 1, -9, -2)]
    check(
        trends.interbank_flows,
        "bank_code month_start transfer_count net running_net",
        expected,
        trans_history=history,
    )


def test_cohort_size_includes_accounts_without_activity(check):
    inputs = {
        "accounts": [
            (10, 1, None, "010131"),
            (20, 1, None, "010101"),
            (30, 1, None, None),
        ],
        "trans_history": [
            debit("001231"),
            debit("010101"),
            debit("010102"),
            debit("020201"),
        ],
    }
    check(
        trends.account_cohort_activity,
        "months_since active_accounts cohort_size active_share",
        [(0, 1, 2, 0.5), (13, 1, 2, 0.5)],
        **inputs,
    )


SPENDING_TABLES = small_bank.DIMENSION_ROWS | {
    "dispositions": [
        *small_bank.DIMENSION_ROWS["dispositions"],
        (104, 1, 10, "OWNER"),
        (105, 3, 10, "OWNER"),
    ],
    "trans_history": [
        debit("010101", 30, trans_id=1, operation="deposit", k_symbol=" FUEL"),
        debit("010202", 10, trans_id=2, operation="Deposit", k_symbol="fuel"),
        debit("010303", 40, account_id=20, k_symbol=""),
        debit("010404", None, trans_id=4, account_id=99),
    ],
}


def test_rollup_includes_rows_with_null_district(check):
    expected = [
        ("district", "North", 1, 2, 1, 40),
        ("district", "South", 2, 0, 1, 40),
        ("district", None, None, 1, 1, None),
    ]
    expected += [
        ("region", region, None, *metrics) for _, region, _, *metrics in expected
    ]
    expected += [(level, None, None, 3, 3, 80) for level in ("year", "total")]
    columns = "level region_name district_id transaction_count account_count transaction_amount"
    check(districts.region_district_rollup, columns, expected, **SPENDING_TABLES)


def test_pivot_matches_operation_names_exactly(check):
    expected = [(1, 30, 0, 10, 40), (2, 0, 40, 0, 40), (3, 0, 0, 0, 0)]
    check(
        districts.district_operation_pivot,
        "district_id deposit no_operation other_operation total",
        expected,
        **SPENDING_TABLES,
    )


def test_joint_owners_count_separately_and_dispositions_are_deduplicated(check):
    check(
        clients.owner_age_gender,
        "age_levels amount_count avg_transactions",
        [("young", 3, 80 / 3), ("senior", 2, 20)],
        **SPENDING_TABLES,
    )


def test_cube_distinguishes_null_operation_from_subtotal(check):
    expected = [
        (level, *group)
        for level in (0, 2, 4, 6)
        for group in [("deposit", 30, 1), ("Deposit", 10, 1), (None, 40, 1)]
    ]
    expected += [(level, None, 80, 2) for level in (1, 3, 5, 7)]
    check(
        clients.demographic_operation_cube,
        "rolled_up operation total owner_count",
        expected,
        **SPENDING_TABLES,
    )


def test_tied_spending_purposes_share_rank(check):
    expected = [("young", "fuel", 2, 0.5, 1), ("young", "unspecified", 1, 0.5, 1)]
    check(
        clients.spending_by_purpose,
        "age_levels purpose debit_count share spend_rank",
        expected,
        **SPENDING_TABLES,
    )


def test_ratio_is_null_for_client_without_owned_accounts(check):
    expected = [(1, 20, 2, 1), (2, 20, 0, None), (3, 20, 2, 1), (4, 40, 1, 1)]
    check(
        clients.client_vs_district,
        "client_id district_mean own_count ratio",
        expected,
        **SPENDING_TABLES,
    )


def test_shared_account_is_fully_attributed_to_each_client(check):
    expected = [
        (1, 1, 1, 1200, 2, "2001-02-02"),
        (2, 1, 0, 1200, 2, "2001-02-02"),
        (3, 2, 0, 1200, 2, "2001-02-02"),
    ]
    columns = (
        "client_id account_count card_count loan_amount transaction_count last_day"
    )
    check(
        clients.client_overview,
        columns,
        [*expected, (4, 1, 0, 0, 0, "2001-03-03")],
        **SPENDING_TABLES,
    )


def test_top_accounts_break_ties_by_lowest_id_and_report_share_of_district_total(check):
    spend_by_account = {1: 10, 2: 10, 3: 10, 4: 10, 5: 10, 6: 50}
    inputs = {
        "accounts": [(key, 1) for key in spend_by_account],
        "trans_history": [
            debit(amount=spend_by_account[key], account_id=key)
            for key in spend_by_account
        ],
    }
    expected = [(1, 6, 0.5), (2, 1, 0.1), (3, 2, 0.1), (4, 3, 0.1), (5, 4, 0.1)]
    check(
        districts.top_accounts_per_district,
        "position account_id share",
        expected,
        **inputs,
    )


def test_percentiles_round_rank_up(check):
    history = [debit(amount=amount) for amount in (7, -1, 0, 100, None)]
    check(
        distributions.amount_percentiles,
        "amount_count min_amount p25 p50 p75 p99",
        [(4, -1, -1, 0, 7, 100)],
        trans_history=history,
    )


def test_equal_values_get_equal_scores(check):
    history = [
        debit(amount=amount, account_id=key)
        for key, amount in enumerate([1, 2, 2, 3, 4, 0])
    ]
    expected = [(0, 1, 1), (1, 1, 2), (2, 1, 2), (3, 1, 4), (4, 1, 5)]
    check(
        distributions.account_value_scores,
        "account_id recency_score turnover_score",
        expected,
        trans_history=history,
    )


def test_payee_is_frequent_at_two_per_thousand_payments(check):
    history = [debit(bank="AB", account=str(max(i, 3))) for i in range(2000)]
    check(
        estimates.approx_frequent_payees,
        "account estimated_count payment_total",
        [("3", 4, 2000)],
        trans_history=history,
    )


def test_rebuilt_log_assigns_batches_by_message_timestamp(check):
    messages = [
        make_message(0, debit(amount=4, trans_id=1), 10),
        make_message(1, debit(amount=None), 9.999999),
        make_message(2, debit("x", 1), 0),
    ]
    first_batch_id = int(at(0).timestamp()) // 10
    expected = [
        (first_batch_id, 1, 0, None),
        (first_batch_id, None, 0, 1),
        (first_batch_id + 1, 1, 1, 4),
    ]
    check(
        logs.rebuild_report_log,
        "batch_id transaction_month transaction_count transaction_amount",
        expected,
        trans_messages=messages,
    )
