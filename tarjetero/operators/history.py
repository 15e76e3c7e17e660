"""Each customer's history of balance bands, from their first balance to their exit.

A month without a balance defaults to the lowest band. Finding those months needs no cross join
of customers and months: a single shuffle collects each customer's bands into one row, and runs
and gaps are derived from the differences between consecutive balance positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, row_number
from pyspark.sql.types import DoubleType, FloatType

from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import parse_date
from tarjetero.functions.numbers import nan_to_null
from tarjetero.operators.calendar import Calendar
from tarjetero.operators.periods import filter_by_date_range
from tarjetero.schemas import CUSTOMER_ID


def filter_valid_balances(
    balances: DataFrame, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """Return the balances with a customer id and a valid ``corte_mes``, parsed as a date."""
    amount = "saldo"
    if isinstance(balances.schema["saldo"].dataType, (FloatType, DoubleType)):
        amount = nan_to_null(col("saldo")).alias("saldo")
    customer_balances = balances.filter(f"{CUSTOMER_ID} IS NOT NULL").select(
        CUSTOMER_ID, "corte_mes", amount
    )
    return filter_by_date_range(customer_balances, "corte_mes", start, end)


def deduplicate_balances(valid_balances: DataFrame) -> DataFrame:
    """Deduplicate repeated and restated balances, keeping the highest per customer and date."""
    return valid_balances.groupBy(CUSTOMER_ID, "corte_mes").agg(
        expr("max(saldo) AS saldo")
    )


def get_latest_exits(exits: DataFrame) -> DataFrame:
    """Return each customer's latest ``fecha_retiro`` as a date, or null if none can be parsed."""
    customer_exits = exits.filter(f"{CUSTOMER_ID} IS NOT NULL")
    return customer_exits.groupBy(CUSTOMER_ID).agg(
        F.max(parse_date("fecha_retiro")).alias("fecha_retiro")
    )


def build_balance_calendar(
    balances: DataFrame, end: date | str | None = None
) -> Calendar:
    """Build a calendar from the distinct balance dates up to and including ``end``."""
    cutoff_dates = filter_by_date_range(
        balances.select("corte_mes"), "corte_mes", end=end
    ).distinct()
    return Calendar(
        balances.sparkSession, (row.corte_mes for row in cutoff_dates.collect())
    )


@dataclass(frozen=True)
class BalanceHistory:
    """Band histories in compact form. Build one with ``build_balance_history``.

    ``timelines`` has one row per customer with a history. ``positions`` holds the sorted cut-off
    positions with a balance, and ``levels`` the highest band at each.
    ``last_position`` is the final cut-off of the customer's history.
    """

    timelines: DataFrame
    calendar: Calendar
    bands: Bands

    def steps(self) -> DataFrame:
        """Return one row per customer and cut-off with a balance.

        Includes ``position``, ``level``, ``last_position``, ``level_before`` (the band at the
        previous cut-off) and ``reach`` (the last cut-off before the next balance).
        """
        exploded = self.timelines.selectExpr(
            "*", "posexplode_outer(positions) AS (i, position)"
        )
        return exploded.selectExpr(
            CUSTOMER_ID,
            "position",
            "levels[i] AS level",
            "if(get(positions, i - 1) < position - 1, 0, get(levels, i - 1)) AS level_before",
            "coalesce(get(positions, i + 1) - 1, last_position) AS reach",
            "last_position",
        )

    def with_level(self, df: DataFrame) -> DataFrame:
        """Add the customer's ``level`` at each ``position``; drop rows outside their history."""
        return (
            df.join(self.timelines, CUSTOMER_ID)
            .filter("position BETWEEN get(positions, 0) AND last_position")
            .selectExpr(
                *df.columns,
                "coalesce(get(levels, int(array_position(positions, position)) - 1), 0) AS level",
            )
        )

    def periods(self) -> DataFrame:
        """Expand the history to one row per customer and cut-off, filling any gaps.

        Returns ``position``, ``level``, ``level_before`` and ``observed``.
        """
        exploded = self.steps().selectExpr(
            "*", "explode(sequence(0, reach - position)) AS since"
        )
        return exploded.selectExpr(
            CUSTOMER_ID,
            "position + since AS position",
            "if(since = 0, level, 0) AS level",
            "CASE since WHEN 0 THEN level_before WHEN 1 THEN level ELSE 0 END AS level_before",
            "since = 0 AS observed",
        )

    def runs(self) -> DataFrame:
        """Return each customer's runs of consecutive cut-offs in the same band.

        Includes the positions ``start``, ``stop`` and ``last_position``, the levels ``state`` and
        ``state_before``, and ``run``, the 0-based run index.
        """
        # A balance can start two runs: one for its own band, and one for the gap that follows it.
        run_starts_sql = """inline(array(
            struct(position AS start, level AS state, level_before AS state_before),
            struct(position + 1 AS start, 0 AS state, level AS state_before)
        ))"""
        candidates = self.steps().selectExpr(
            CUSTOMER_ID, "reach", "last_position", run_starts_sql
        )
        run_starts = candidates.filter("start <= reach AND NOT state <=> state_before")
        window = Window.partitionBy(CUSTOMER_ID).orderBy("start")
        return run_starts.select(
            CUSTOMER_ID,
            "start",
            coalesce(lead("start").over(window) - 1, "last_position").alias("stop"),
            "state",
            "state_before",
            "last_position",
            (row_number().over(window) - 1).alias("run"),
        )


def build_balance_history(
    balances: DataFrame,
    exits: DataFrame,
    *,
    keep_active: bool = False,
    as_of: date | str | None = None,
    bands: Bands = BALANCE_BANDS,
    calendar: Calendar | None = None,
) -> BalanceHistory:
    """Build each customer's history from their first balance through their latest exit date.

    Customers without an exit date are excluded unless ``keep_active`` is set, which extends their
    history to the end of the calendar. ``as_of`` truncates the calendar. Pass a ``calendar``
    instead when ``balances`` contains only a subset of customers.

    Each task pre-aggregates a customer's rows into a set of (cut-off, band) pairs before the
    shuffle. The set's size is bounded by cut-offs times bands, regardless of the row count.
    """
    if calendar is None:
        calendar = build_balance_calendar(balances, as_of)
    exit_positions = calendar.locate(
        get_latest_exits(exits), "fecha_retiro", "last_position"
    )

    # Pack each cut-off and band into one integer that sorts by cut-off, then by band.
    num_bands = len(bands.labels)
    customers = (
        calendar.number(filter_valid_balances(balances, end=as_of), "corte_mes")
        .withColumn("mark", expr(f"position * {num_bands}") + bands.level("saldo"))
        .groupBy(CUSTOMER_ID)
        .agg(expr("sort_array(collect_set(mark)) AS marks"))
        .join(exit_positions, CUSTOMER_ID, "left" if keep_active else "inner")
    )
    if keep_active:
        customers = customers.fillna({"last_position": len(calendar)})

    # A packed value has its cut-off's highest band if the next value belongs to a later cut-off.
    max_band_until_exit_sql = f"""filter(marks, (mark, i) ->
        mark DIV {num_bands} < least(get(marks, i + 1) DIV {num_bands}, last_position + 1))"""
    timelines = (
        customers.filter(f"marks[0] DIV {num_bands} <= last_position")
        .withColumn("marks", expr(max_band_until_exit_sql))
        .selectExpr(
            CUSTOMER_ID,
            f"transform(marks, mark -> int(mark DIV {num_bands})) AS positions",
            f"transform(marks, mark -> mark % {num_bands}) AS levels",
            "last_position",
        )
    )
    return BalanceHistory(timelines, calendar, bands)
