"""Logistic regression models for loan default and account attrition."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import parse_compact_date
from tillstream.functions.numbers import ratio, signed_log
from tillstream.operators.frames import filter_not_null, union_by_name
from tillstream.operators.joins import lookup_join
from tillstream.operators.sampling import is_held_out
from tillstream.schemas import BAD_LOAN_STATUSES, CREDIT, DEBIT, GOOD_LOAN_STATUSES
from tillstream.sources.bank import BankDataset
from tillstream.sources.scratch import materialize
from tillstream.sources.warehouse import Target, open_target

_RECENT_DAYS = 90
_PRIOR_WEIGHT = 1e-3


def score_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Score examples with a fitted or loaded model, replacing `inputs` with the `risk` probability."""
    terms = (
        F.col("inputs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop("inputs")


def _assemble_features(features: Mapping[str, Column]) -> Column:
    return F.array(
        *[
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in features.values()
        ]
    )


def _fit_and_score(
    examples: DataFrame, num_features: int, model_path: str
) -> DataFrame:
    """Fit on the labelled examples that are not held out, save the model, and score all examples."""
    examples = materialize(examples, "examples")
    training = (
        filter_not_null(examples, "label")
        .filter(~F.col("held_out"))
        .withColumn("weight", F.lit(1.0))
    )
    # Add one low-weight example per class so the model can be fitted even if a class is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("label"),
        F.array_repeat(F.lit(0.0), num_features).alias("inputs"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.02, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        union_by_name([training, prior]).withColumn(
            "features", array_to_vector("inputs")
        )
    )
    model.save(model_path)
    return score_risk(model, examples)


def _loan_features() -> dict[str, Column]:
    payments = F.col("payments").cast("double")
    active_days = F.col("active_days")
    return {
        "amount": signed_log("amount"),
        "duration": signed_log("duration"),
        "payments": signed_log(payments),
        "has_history": active_days > 0,
        "active_days": signed_log(active_days),
        "was_overdrawn": F.col("overdrawn_days") > 0,
        "overdrawn_share": ratio(F.col("overdrawn_days"), active_days),
        "lowest_balance": signed_log("lowest_balance"),
        "recent_balance": signed_log("recent_balance"),
        "recent_income": signed_log("recent_income"),
        "recent_outgoings": signed_log("recent_outgoings"),
        "instalments_in_balance": signed_log(ratio(F.col("recent_balance"), payments)),
        "instalments_in_income": signed_log(ratio(F.col("recent_income"), payments)),
    }


def build_loan_examples(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Build one example per dated loan, using account history from strictly before the grant date.

    Grant dates are unioned with the bookings, and point-in-time features are computed with windows
    over the daily aggregates. This avoids joining loans to individual bookings.
    """
    account_day_keys = ["account_id", "day"]
    dated_loans = filter_not_null(
        loans.withColumn("day", parse_compact_date("date")), *account_day_keys
    )
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("day"))
    history_window, recent_window = (
        account_window.rangeBetween(start, -1)
        for start in (Window.unboundedPreceding, -_RECENT_DAYS)
    )
    account_features = (
        union_by_name(
            [
                filter_not_null(bookings, *account_day_keys),
                dated_loans.select(*account_day_keys, "loan_id"),
            ]
        )
        .groupBy(*account_day_keys)
        .agg(
            F.count("loan_id").alias("grants"),
            F.min("balance").cast("double").alias("low"),
            F.sum(F.when(F.col("type") == CREDIT, F.col("amount")))
            .cast("double")
            .alias("income"),
            F.sum(F.when(F.col("type") == DEBIT, F.col("amount")))
            .cast("double")
            .alias("outgoings"),
        )
        .withColumns(
            {
                "active_days": F.count("low").over(history_window),
                "overdrawn_days": F.count_if(F.col("low") < 0).over(history_window),
                "lowest_balance": F.min("low").over(history_window),
                "recent_balance": F.avg("low").over(recent_window),
                "recent_income": F.sum("income").over(recent_window),
                "recent_outgoings": F.sum("outgoings").over(recent_window),
            }
        )
        .filter("grants > 0")
    )
    status = F.col("status")
    return lookup_join(dated_loans, account_features, account_day_keys).select(
        "loan_id",
        is_held_out("loan_id").alias("held_out"),
        F.when(status.isin(*BAD_LOAN_STATUSES), 1)
        .when(status.isin(*GOOD_LOAN_STATUSES), 0)
        .alias("label"),
        _assemble_features(_loan_features()).alias("inputs"),
    )


def loan_default_model(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Train the loan default model and score every loan. 20% of loans are held out for testing."""
    bank = BankDataset(spark, data_dir)
    model_path = open_target(spark, target).new_model_path("loan_default")
    return _fit_and_score(
        build_loan_examples(bank.loans, bank.bookings),
        len(_loan_features()),
        model_path,
    )


def _attrition_features() -> dict[str, Column]:
    """Return feature aggregates over an account's bookings. `age` is in days and null on or after the cutoff."""
    age = F.col("age")
    is_debit = F.col("type") == DEBIT
    features = {
        "idle_days": signed_log(F.min(age)),
        "days_since_debit": signed_log(
            F.least(F.min(F.when(is_debit, age)), F.lit(365))
        ),
        "tenure": signed_log(F.max(age)),
        "recent_balance": signed_log(
            F.avg(F.when(age <= _RECENT_DAYS, F.col("balance")))
        ),
    }
    for min_age, max_age in ((1, 14), (15, 30), (31, 60), (61, 90), (91, 180)):
        in_period = age.between(min_age, max_age)
        features[f"bookings_{max_age}"] = signed_log(F.count_if(in_period))
        features[f"debits_{max_age}"] = signed_log(F.count_if(in_period & is_debit))
    return features


def build_attrition_examples(bookings: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build one example per account active in the quarter before `cutoff`, labelled 1 if inactive in the next."""
    day, cutoff_day = F.col("day"), F.lit(cutoff)
    active_before = F.bool_or(
        (day >= F.add_months(cutoff_day, -3)) & (day < cutoff_day)
    )
    active_after = F.bool_or((day >= cutoff_day) & (day < F.add_months(cutoff_day, 3)))
    return (
        filter_not_null(bookings, "account_id", "day")
        .withColumn("age", F.when(day < cutoff_day, F.date_diff(cutoff_day, day)))
        .groupBy("account_id")
        .agg(
            is_held_out("account_id").alias("held_out"),
            (~active_after).cast("int").alias("label"),
            _assemble_features(_attrition_features()).alias("inputs"),
            active_before.alias("active"),
        )
        .filter("active")
        .drop("active")
    )


def account_attrition_model(
    spark: SparkSession,
    data_dir: str,
    target: Target = None,
    cutoff: datetime.date = datetime.date(2001, 10, 1),
) -> DataFrame:
    """Train a model and score active accounts for next-quarter attrition. 20% are held out for testing."""
    examples = build_attrition_examples(BankDataset(spark, data_dir).bookings, cutoff)
    model_path = open_target(spark, target).new_model_path("account_attrition")
    return _fit_and_score(examples, len(_attrition_features()), model_path)
