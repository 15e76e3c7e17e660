"""Reports on each customer's balance band history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr

from tarjetero.operators.history import BalanceHistory
from tarjetero.operators.runs import get_longest_runs
from tarjetero.schemas import CUSTOMER_ID


def find_longest_streaks(history: BalanceHistory, **aggregations: Column) -> DataFrame:
    """Find each customer's longest run in a single band, choosing the latest on ties.

    ``racha`` is the number of cut-offs from ``fecha_inicio`` through ``fecha_fin``, and ``nivel``
    is the band. ``aggregations`` are computed over all the customer's rows in ``history.runs()``.
    """
    longest_runs = get_longest_runs(history.runs(), [CUSTOMER_ID], **aggregations)
    return longest_runs.select(*_streak_columns(history), *aggregations)


def find_longest_streaks_per_band(history: BalanceHistory) -> DataFrame:
    """Return the longest run, run count and cut-off count for each customer and band."""
    longest_runs = get_longest_runs(
        history.runs().withColumn("band", col("state")),
        [CUSTOMER_ID, "band"],
        runs=count("*"),
        periods=expr("sum(stop - start + 1)"),
    )
    return longest_runs.select(*_streak_columns(history), "runs", "periods")


def find_current_streaks(history: BalanceHistory) -> DataFrame:
    """Return the runs that include the latest cut-off, each with its previous band."""
    current_runs = history.runs().filter(f"stop = {len(history.calendar)}")
    return current_runs.select(
        CUSTOMER_ID,
        history.bands.label("state").alias("nivel"),
        history.calendar.date_at("start").alias("fecha_inicio"),
        expr("bigint(stop - start + 1) AS racha"),
        history.bands.label("state_before").alias("previous_band"),
    )


def get_band_runs(history: BalanceHistory) -> DataFrame:
    """Return every run with its band, date range and length, numbered chronologically from 0."""
    return history.runs().select(
        CUSTOMER_ID,
        expr("bigint(run) AS ranking_rachas"),
        history.bands.label("state").alias("nivel"),
        history.calendar.date_at("start").alias("min_corte_mes"),
        history.calendar.date_at("stop").alias("max_corte_mes"),
        expr("bigint(stop - start + 1) AS conteo"),
    )


def label_periods(history: BalanceHistory) -> DataFrame:
    """Return one row per customer and cut-off, with its band and run number."""
    cumulative_window = (
        Window.partitionBy(CUSTOMER_ID)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return history.periods().select(
        CUSTOMER_ID,
        history.calendar.date_at("position").alias("corte_mes"),
        history.bands.label("level").alias("nivel"),
        "observed",
        history.bands.label("level_before").alias("previous_band"),
        count("*").over(cumulative_window).alias("period_number"),
        expr("count_if(level <> level_before)")
        .over(cumulative_window)
        .alias("ranking_rachas"),
    )


def balance_gaps(history: BalanceHistory) -> DataFrame:
    """Find the ranges of consecutive cut-offs for which a customer has no balance row."""
    return (
        history.steps()
        .filter("reach > position")
        .select(
            CUSTOMER_ID,
            history.calendar.date_at(expr("position + 1")).alias("fecha_inicio"),
            history.calendar.date_at("reach").alias("fecha_fin"),
            expr("bigint(reach - position) AS periods"),
            expr("reach = last_position AS reaches_end"),
        )
    )


def _streak_columns(history: BalanceHistory) -> list[Column | str]:
    return [
        CUSTOMER_ID,
        expr("length AS racha"),
        history.calendar.date_at("start").alias("fecha_inicio"),
        history.calendar.date_at("stop").alias("fecha_fin"),
        history.bands.label("state").alias("nivel"),
    ]
