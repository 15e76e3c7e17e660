"""The calendar of cut-off dates shared by all customers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, broadcast, element_at, expr, get, lit, when

from tarjetero.functions.columns import column


class Calendar:
    """The distinct cut-off dates, sorted and indexed from 1.

    The next cut-off is always at ``position + 1``, even when months are missing from the data.
    The calendar's size depends on the date range, not the data volume: four-digit years allow at
    most 3.7 million days, so it is safe to collect and broadcast.
    """

    def __init__(self, spark: SparkSession, dates: Iterable[date]) -> None:
        self.dates = tuple(sorted(set(dates)))
        self._spark = spark
        iso_dates = " ".join(day.isoformat() for day in self.dates)
        self._array = expr(
            f"CAST(array_remove(split('{iso_dates}', ' '), '') AS ARRAY<DATE>)"
        )

    def __len__(self) -> int:
        return len(self.dates)

    def date_at(self, position: Column | str) -> Column:
        """Return the cut-off date at a 1-based position."""
        return element_at(self._array, column(position))

    def number(self, df: DataFrame, date_col: str) -> DataFrame:
        """Keep the rows dated on a cut-off, and add that cut-off's ``position``."""
        positions = self._positions().withColumnRenamed("_day", date_col)
        return df.join(broadcast(positions), date_col)

    def locate(self, df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        """Add the position of the latest cut-off on or before each row's date, or 0 if none.

        Rows with a null date get null. The lookup is a binary search over the cut-offs, so its
        cost does not depend on the number of days between them.
        """

        def search_step(acc: Column, step: Column) -> Column:
            can_advance = get(self._array, acc + step - 1) <= column(date_col)
            return when(can_advance, acc + step).otherwise(acc)

        steps = [2**power for power in reversed(range(max(len(self), 1).bit_length()))]
        position = aggregate(lit(steps), lit(0), search_step)
        return df.withColumn(output_col, when(column(date_col).isNotNull(), position))

    def _positions(self) -> DataFrame:
        range_df = self._spark.range(1, len(self) + 1, numPartitions=1)
        position = expr("int(id)")
        return range_df.select(
            position.alias("position"), self.date_at(position).alias("_day")
        )
