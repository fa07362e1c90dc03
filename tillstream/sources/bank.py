"""Named accessors for the bank's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream import schemas
from tillstream.functions.dates import parse_compact_date
from tillstream.operators.frames import with_columns_no_pushdown
from tillstream.operators.messages import filter_accepted, decode
from tillstream.sources.csv_files import read_deliveries
from tillstream.sources.database import Database
from tillstream.sources.topics import FolderTopic
from tillstream.sources.warehouse import Warehouse

# Storage backends that support reading and appending to dimension tables.
Store = Warehouse | Database


class BankDataset(Warehouse):
    """A directory containing the tables defined in `tillstream.schemas`."""

    @property
    def districts(self) -> DataFrame:
        return self.read(schemas.DISTRICTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.ACCOUNTS)

    @property
    def clients(self) -> DataFrame:
        return self.read(schemas.CLIENTS)

    @property
    def loans(self) -> DataFrame:
        return self.read(schemas.LOANS)

    @property
    def dispositions(self) -> DataFrame:
        return self.read(schemas.DISPOSITIONS)

    @property
    def cards(self) -> DataFrame:
        return self.read(schemas.CARDS)

    @property
    def history(self) -> DataFrame:
        return self.read(schemas.HISTORY)

    @property
    def bookings(self) -> DataFrame:
        """The transaction history with a parsed `day` column, which is null for invalid dates."""
        return with_columns_no_pushdown(self.history, day=parse_compact_date("date"))

    @property
    def distinct_bookings(self) -> DataFrame:
        """The bookings with exact duplicates removed. Filters are still pushed down to the scan."""
        return with_columns_no_pushdown(
            self.history.distinct(), day=parse_compact_date("date")
        )

    @property
    def messages(self) -> DataFrame:
        return self.read(schemas.MESSAGES)

    @property
    def topic(self) -> FolderTopic:
        """The retained transaction topic."""
        return FolderTopic.from_settings(self.spark, self.root, schemas.MESSAGES.name)

    @property
    def transactions(self) -> DataFrame:
        """The accepted messages from the retained topic, decoded into typed columns."""
        return filter_accepted(decode(self.topic.read()))

    def deliveries(self, source: str | None = None) -> DataFrame:
        """Return the raw lines to load, from the files under `source` if given, otherwise from the staging table."""
        return (
            read_deliveries(self.spark, source)
            if source
            else self.read(schemas.STAGED_LINES)
        )
