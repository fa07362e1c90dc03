"""Load a single dimension table together with its dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.plans.loading.dimensions import (
    QUARANTINE_TABLE,
    copy_missing_tables,
    load_sound_lines,
)
from tillstream.plans.loading.quarantine import write_quarantine
from tillstream.schemas import TableSpec
from tillstream.sources.bank import BankDataset
from tillstream.sources.warehouse import Target, open_target


def resolve_load_order(spec: TableSpec) -> list[TableSpec]:
    """Return the table and its transitive foreign key dependencies, in load order."""
    required = {spec}.union(
        *(resolve_load_order(parent) for parent in spec.parents.values())
    )
    return [table for table in schemas.DIMENSIONS if table in required]


def load_table(
    bank: BankDataset, spec: TableSpec, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load the valid records for a table and its dependencies, and return the full table."""
    warehouse = open_target(bank.spark, target)
    specs = resolve_load_order(spec)
    copy_missing_tables(bank, warehouse, specs)
    lines = load_sound_lines(bank.deliveries(source), warehouse, specs)
    write_quarantine(warehouse, QUARANTINE_TABLE, lines)
    return warehouse.read(spec)


def load_districts(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load district.csv, whose columns A1 to A3 are the id, the name and the region."""
    return load_table(BankDataset(spark, data_dir), schemas.DISTRICTS, target, source)


def load_accounts(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load account.csv, renaming `date` to `dt`."""
    return load_table(BankDataset(spark, data_dir), schemas.ACCOUNTS, target, source)


def load_clients(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load client.csv, keeping gender and age band as provided."""
    return load_table(BankDataset(spark, data_dir), schemas.CLIENTS, target, source)


def load_loans(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load loan.csv, keeping its amounts exact to the cent."""
    return load_table(BankDataset(spark, data_dir), schemas.LOANS, target, source)


def load_dispositions(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load disposition.csv, which links clients to accounts."""
    return load_table(
        BankDataset(spark, data_dir), schemas.DISPOSITIONS, target, source
    )


def load_cards(
    spark: SparkSession, data_dir: str, target: Target = None, source: str | None = None
) -> DataFrame:
    """Load card.csv, which links cards to dispositions."""
    return load_table(BankDataset(spark, data_dir), schemas.CARDS, target, source)
