"""Filter bronze price rows by month without parsing the full history.

Bronze has no date column, only labels such as ``agosto de 2025``. The few distinct labels are
parsed separately, so a label filter can be pushed down to the Parquet scan to skip old files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions.dates import calendar_day, parse_month_label
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.sizing import repartition_for_parallelism
from frota.settings import MONTH_LABELS


def price_month(as_written: bool = False) -> Column:
    """Parse the month from a bronze price row's label."""
    return parse_month_label(F.col("data_consulta"), as_written)


class PriceMonths:
    """Month filters for bronze prices, backed by cached labels of the latest months."""

    def __init__(self, bronze: DataFrame, as_written: bool = False):
        self.bronze = bronze
        self._month = price_month(as_written)
        limit = MONTH_LABELS.get(bronze.sparkSession)
        labels = with_columns_evaluated_once(
            bronze.select("data_consulta").distinct(), month=self._month
        )
        self._labels = dict(labels.dropna().orderBy(F.desc("month")).take(limit + 1))
        self._has_all = len(self._labels) <= limit

    def latest(self, count: int = 1) -> list[date]:
        """Return up to ``count`` of the latest months in the data, newest first."""
        return sorted(set(self._labels.values()), reverse=True)[:count]

    def is_dated(self) -> Column:
        """Return a predicate for rows with a valid month label."""
        if self._has_all:
            return F.col("data_consulta").isin(list(self._labels))
        return self._month.isNotNull()

    def is_of(self, months: Sequence[date]) -> Column:
        """Return a predicate for ``months``, parsing each row unless all their labels are cached."""
        if self._has_all or all(month > min(self._labels.values()) for month in months):
            matching_labels = [
                label for label, month in self._labels.items() if month in months
            ]
            return F.col("data_consulta").isin(matching_labels)
        return self._month.isin(*map(calendar_day, months))

    def rows_of(self, months: Sequence[date]) -> DataFrame:
        """Filter to ``months`` and repartition, since their rows are clustered in a few files."""
        selectivity = len(months) / max(len(set(self._labels.values())), 1)
        return repartition_for_parallelism(
            self.bronze.filter(self.is_of(months)), selectivity
        )
