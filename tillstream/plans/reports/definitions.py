"""Definitions of the four reports, shared by the batch and streaming jobs.

Reports are computed by summing tallies. A tally is a partial aggregate of one or more transactions,
so pre-aggregating the input does not change the result. Duplicates are counted, debits are not
negated, and null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import ratio
from tillstream.operators.enrich import DEMOGRAPHICS, count_clients_by_demographics
from tillstream.operators.frames import union_by_name

REFRESH_SECONDS = 10

_TALLY_COLUMNS = ("row_count", "id_count", "amount_count", "amount")


@dataclass(frozen=True)
class Report:
    """A report's table name, grouping keys and aggregate expressions.

    Attributes:
        measure: name of the monetary aggregate column.
        refresh_seconds: refresh interval of the streaming report; 0 means as soon as possible.
    """

    name: str
    keys: tuple[str, ...]
    aggregates: Callable[[], list[Column]]
    measure: str
    refresh_seconds: float = REFRESH_SECONDS

    def exact(self, tallies: DataFrame) -> DataFrame:
        """Compute the report, keeping its sums as decimals."""
        return tallies.groupBy(*self.keys).agg(*self.aggregates())

    def of(self, tallies: DataFrame) -> DataFrame:
        """Compute the report in its published form, with the measure cast to double."""
        return self.exact(tallies).withColumn(
            self.measure, F.col(self.measure).cast("double")
        )


def _trend_aggregates() -> list[Column]:
    return [
        F.sum("id_count").alias("transaction_count"),
        F.sum("amount").alias("transaction_amount"),
    ]


def _total_aggregates() -> list[Column]:
    return [F.sum("amount").alias("total")]


def _mean_aggregates() -> list[Column]:
    return [ratio(F.sum("amount"), F.sum("amount_count")).alias("avg_transactions")]


MONTHLY_TREND = Report(
    "monthly_trend", ("transaction_month",), _trend_aggregates, "transaction_amount"
)
YEARLY_TREND = Report(
    "yearly_trend", ("transaction_year",), _trend_aggregates, "transaction_amount"
)
OPS_TOTALS = Report(
    "ops_totals", ("operation",), _total_aggregates, "total", refresh_seconds=0
)
# Computed from the output of `aggregate_by_demographics`.
BY_AGE_GENDER = Report(
    "trans_by_age_gender", DEMOGRAPHICS, _mean_aggregates, "avg_transactions"
)

REPORTS = (MONTHLY_TREND, YEARLY_TREND, BY_AGE_GENDER, OPS_TOTALS)


def to_tallies(transactions: DataFrame) -> DataFrame:
    """Add the count columns that turn each transaction into a tally."""
    return transactions.withColumns(
        {
            "row_count": F.lit(1),
            "id_count": F.col("trans_id").isNotNull().cast("int"),
            "amount_count": F.col("amount").isNotNull().cast("int"),
        }
    )


def negate_tallies(tallies: DataFrame) -> DataFrame:
    """Negate the counts and amounts, producing retractions of the given tallies."""
    return tallies.withColumns({name: -F.col(name) for name in _TALLY_COLUMNS})


def tally_aggregates() -> list[Column]:
    """Return the sum expressions that merge tallies."""
    return [F.sum(name).alias(name) for name in _TALLY_COLUMNS]


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Pre-aggregate tallies for all four reports in one pass using grouping sets.

    Each tally is counted twice: by year, month and operation (`pooled` = 1), and by account (`pooled` = 0).
    """
    period_keys = ["transaction_year", "transaction_month", "operation"]
    grouped = tallies.groupingSets(
        [period_keys, ["account_id"]], *period_keys, "account_id"
    )
    return grouped.agg(F.grouping("account_id").alias("pooled"), *tally_aggregates())


def aggregate_by_district(tallies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one tally per district, pre-aggregating by account to avoid skew in the join."""
    by_account = tallies.groupBy("account_id").agg(*tally_aggregates())
    return (
        by_account.join(accounts, "account_id")
        .groupBy("district_id")
        .agg(*tally_aggregates())
    )


def aggregate_by_demographics(
    tallies: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return amounts by age band and gender, each counted once per client living in the account's district.

    Account ownership is ignored. Multiplying district totals by client counts gives the same sums
    as joining every transaction to every resident, without the join fan-out.
    """
    weight = F.col("client_count").cast("decimal(19,0)")
    return (
        aggregate_by_district(tallies, accounts)
        .join(count_clients_by_demographics(clients), "district_id")
        .select(
            *DEMOGRAPHICS,
            (F.col("amount") * weight).cast("decimal(38,2)").alias("amount"),
            *[
                (F.col(name) * weight).cast("decimal(38,0)").alias(name)
                for name in ("row_count", "amount_count")
            ],
        )
    )


def union_reports(tables: Mapping[Report, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame, with the name in `report` and the monetary value in `measure`."""
    combined = union_by_name(
        table.withColumnRenamed(report.measure, "measure").withColumn(
            "report", F.lit(report.name)
        )
        for report, table in tables.items()
    )
    key_columns = ["report", *(key for report in tables for key in report.keys)]
    return combined.select(
        *key_columns, *[name for name in combined.columns if name not in key_columns]
    )
