"""Ad hoc batch reports over the retained topic, with no streaming query or output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.dates import BASE_YEAR
from tillstream.operators.messages import with_calendar
from tillstream.plans.reports import definitions
from tillstream.plans.reports.batch import DELIMITED_COLUMNS
from tillstream.plans.reports.definitions import to_tallies, aggregate_by_demographics
from tillstream.sources.bank import BankDataset
from tillstream.sources.catalog_tables import cast_with_overflow_flag


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and amount by calendar month, across all years."""
    return definitions.MONTHLY_TREND.of(
        to_tallies(BankDataset(spark, data_dir).transactions)
    )


def yearly_trend(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return the transaction count and amount by year, in the 100-year window starting at `base_year`."""
    transactions_df = with_calendar(
        BankDataset(spark, data_dir).transactions, base_year
    )
    return definitions.YEARLY_TREND.of(to_tallies(transactions_df))


def ops_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount by operation type."""
    return definitions.OPS_TOTALS.of(
        to_tallies(BankDataset(spark, data_dir).transactions)
    )


def trans_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount by age band and gender of the clients who live in the account's district."""
    bank = BankDataset(spark, data_dir)
    tallies_df = aggregate_by_demographics(
        to_tallies(bank.transactions), bank.accounts, bank.clients
    )
    return definitions.BY_AGE_GENDER.of(tallies_df)


def whole_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly trend cast to the text table schema, to check which years overflow before exporting."""
    report = definitions.YEARLY_TREND
    return cast_with_overflow_flag(
        report.exact(to_tallies(BankDataset(spark, data_dir).transactions)),
        DELIMITED_COLUMNS[report],
    )
