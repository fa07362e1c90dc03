"""Tests for model accuracy on held-out rows and for data leakage."""

from __future__ import annotations

import datetime
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support import (
    assert_rows_equal,
    reference_parse_date,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.plans.models import risk
from tillstream.plans.models.forecasts import district_volume_forecast
from tillstream.plans.models.purposes import purpose_classifier
from tillstream.plans.models.segments import account_segments
from tillstream.sources.bank import BankDataset

JULY = datetime.date(2001, 7, 1)


def area_under_curve(scored_df):
    held_out_rows = [row for row in collect_records(scored_df) if row["held_out"]]
    negative_scores, positive_scores = (
        np.array([row["risk"] for row in held_out_rows if row["label"] == label])
        for label in (0, 1)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def test_loan_default_model_meets_min_auc_and_matches_saved_model(
    spark, large_dir, warehouse
):
    scored_df = risk.loan_default_model(spark, large_dir, warehouse)
    assert area_under_curve(scored_df) >= 0.65
    bank = BankDataset(spark, large_dir)
    saved_model = LogisticRegressionModel.load(
        warehouse.latest_model_path("loan_default")
    )
    assert_rows_equal(
        risk.score_risk(
            saved_model, risk.build_loan_examples(bank.loans, bank.bookings)
        ),
        scored_df,
    )


def test_attrition_model_meets_min_auc(spark, large_dir):
    assert area_under_curve(risk.account_attrition_model(spark, large_dir)) >= 0.72


def test_loan_risk_ignores_held_out_labels_and_transactions_on_or_after_grant_date(
    spark, odd_dir, make_bank
):
    loans = [loan | {"date": "010629"} for loan in read_table_rows(odd_dir, "loans")]
    history = read_table_rows(odd_dir, "trans_history")
    relabelled_loans = [
        loan | {"status": "B"} if loan["loan_id"] % 5 == 0 else loan for loan in loans
    ]
    pre_grant_history = [
        row
        for row in history
        if (reference_parse_date(row["date"]) or JULY) < reference_parse_date("010629")
    ]
    baseline_scores, modified_scores = (
        collect_rows(
            risk.loan_default_model(
                spark, make_bank(loans=loan_rows, trans_history=history_rows)
            ),
            "loan_id",
            "risk",
        )
        for loan_rows, history_rows in [
            (loans, history),
            (relabelled_loans, pre_grant_history),
        ]
    )
    assert_rows_equal(baseline_scores, modified_scores)
    assert {loan_id for loan_id, _ in baseline_scores} == {
        loan["loan_id"] for loan in loans if loan["account_id"] is not None
    }


def test_attrition_labels_and_single_class_training_set(spark, make_bank):
    dates_by_account = {
        1: ["010701"],
        2: ["010930", "020101"],
        5: ["010701", "011001"],
        10: ["010701"],
        3: ["010630", "011231"],
    }
    history = [
        {"account_id": account_id, "date": date}
        for account_id in dates_by_account
        for date in dates_by_account[account_id]
    ]
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(
            risk.account_attrition_model(spark, make_bank(trans_history=history))
        )
    }
    labels = {account_id: row[:2] for account_id, row in predictions.items()}
    assert labels == {1: (False, 1), 2: (False, 1), 5: (True, 0), 10: (True, 1)}
    assert 0.5 < predictions[5][2] == predictions[10][2] <= 1


def test_purpose_classifier_meets_min_held_out_accuracy(spark, sample_dir):
    predictions = collect_records(purpose_classifier(spark, sample_dir))
    assert (
        np.mean(
            [
                row["predicted"] == row["label"]
                for row in predictions
                if row["held_out"] and row["label"]
            ]
        )
        >= 0.8
    )


def test_purpose_classifier_predicts_a_training_label_for_every_row(
    spark, odd_dir, make_bank
):
    history = (
        read_table_rows(odd_dir, "trans_history")
        + [{"trans_id": 5, "type": "new", "k_symbol": "unseen"}] * 50
        + [{}]
    )
    predictions = collect_records(
        purpose_classifier(spark, make_bank(trans_history=history))
    )
    assert len(predictions) == len(history)
    assert {row["predicted"] for row in predictions} <= {
        row["label"] for row in predictions if not row["held_out"]
    } - {None}


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    accounts_pdf = account_segments(spark, sample_dir).toPandas()
    features = np.column_stack(
        [
            np.log(accounts_pdf.booking_count),
            np.log(accounts_pdf.mean_amount),
            accounts_pdf.cash_share,
            accounts_pdf.card_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(accounts_pdf.segment) == set(range(6))
    centroids = np.array(
        [features[accounts_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), accounts_pdf.segment].sum()
        <= (features**2).sum() / 2
    )


def test_accounts_with_identical_features_share_a_segment(spark, make_bank):
    history = [
        {"account_id": account_id, "amount": amount}
        for account_id in (1, 2, 3, None)
        for amount in ("0.10", -1, None)
    ]
    segments_df = account_segments(spark, make_bank(trans_history=history))
    assert_rows_equal(
        segments_df, [(account_id, 1, 0.1, 0.0, 0.0, 0) for account_id in (1, 2, 3)]
    )


def test_segmentation_handles_fewer_points_than_clusters(spark, make_bank):
    history = [
        {"account_id": account_id, "amount": 1 + account_id % 2}
        for account_id in range(4)
    ]
    segment_by_account = dict(
        collect_rows(
            account_segments(spark, make_bank(trans_history=history)),
            "account_id",
            "segment",
        )
    )
    assert (
        segment_by_account[0]
        == segment_by_account[2]
        != segment_by_account[1]
        == segment_by_account[3]
    )


def monthly_counts(data_dir):
    district_by_account = {
        row["account_id"]: row["district_id"]
        for row in read_table_rows(data_dir, "accounts")
    }
    district_dates = (
        (district_by_account.get(row["account_id"]), reference_parse_date(row["date"]))
        for row in read_table_rows(data_dir, "trans_history")
    )
    return Counter(
        (district_id, date.replace(day=1))
        for district_id, date in district_dates
        if district_id is not None and date
    )


def test_forecast_outperforms_prior_year_mean_baseline(spark, sample_dir):
    counts = monthly_counts(sample_dir)
    rows = collect_rows(district_volume_forecast(spark, sample_dir))
    months = [JULY.replace(month=month) for month in range(7, 13)]
    training_districts = {district_id for district_id, month in counts if month < JULY}
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (district_id, month, counts[district_id, month])
            for district_id in training_districts
            for month in months
        ],
    )
    prior_year_counts = Counter()
    for (district_id, month), count in counts.items():
        prior_year_counts[district_id] += count * (
            JULY.replace(year=2000) <= month < JULY
        )
    baseline_error = sum(
        abs(actual - prior_year_counts[district_id] / 12)
        for district_id, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in rows) < baseline_error
    )


def test_forecast_has_no_future_data_leakage(spark, odd_dir, make_bank):
    accounts = [
        *read_table_rows(odd_dir, "accounts"),
        {"account_id": 500, "district_id": 500},
    ]
    history = [
        *read_table_rows(odd_dir, "trans_history"),
        {"account_id": 500, "date": "010630"},
    ]
    training_history = [
        row for row in history if (reference_parse_date(row["date"]) or JULY) < JULY
    ]
    with_future_data, without_future_data = (
        collect_rows(
            district_volume_forecast(
                spark, make_bank(accounts=accounts, trans_history=rows)
            ).drop("actual_count")
        )
        for rows in (history, training_history)
    )
    assert_rows_equal(with_future_data, without_future_data)
    assert all(0 <= forecast < np.inf for *_, forecast in without_future_data)


@pytest.mark.parametrize(
    "job",
    [
        risk.loan_default_model,
        purpose_classifier,
        account_segments,
        district_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
