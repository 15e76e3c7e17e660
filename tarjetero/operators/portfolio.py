"""Portfolio-level reports: band distribution, band transitions, exit rates and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lag, lead, lit, when

from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import parse_date
from tarjetero.functions.numbers import MONEY_TOTAL_TYPE
from tarjetero.operators.calendar import Calendar
from tarjetero.operators.combine import union_all
from tarjetero.operators.history import (
    BalanceHistory,
    build_balance_calendar,
    filter_valid_balances,
    deduplicate_balances,
    get_latest_exits,
)
from tarjetero.operators.ranking import share_of_group_total
from tarjetero.schemas import CUSTOMER_ID


def compute_band_distribution(
    balances: DataFrame, exits: DataFrame, bands: Bands = BALANCE_BANDS
) -> DataFrame:
    """Compute the customer count and total balance per band and cut-off.

    ``filled`` counts the customers imputed into the lowest band. It is computed as active customers
    minus those with a balance at the cut-off, which avoids materializing each customer's gaps.
    """
    calendar = build_balance_calendar(balances)
    observed_totals = (
        calendar.number(
            deduplicate_balances(filter_valid_balances(balances)), "corte_mes"
        )
        .join(get_latest_exits(exits), CUSTOMER_ID, "left")
        .filter("fecha_retiro IS NULL OR corte_mes <= fecha_retiro")
        .groupBy("position", bands.level("saldo").alias("level"))
        .agg(expr("count(*) AS observed"), expr("sum(saldo) AS amount"))
    )
    active_counts = (
        _compute_active_periods(balances, exits, calendar, "left")
        .filter("first_position <= last_position")
        .groupBy("first_position", "last_position")
        .count()
        .selectExpr(
            "explode(sequence(first_position, last_position)) AS position",
            "0 AS level",
            "count AS present",
        )
    )
    observed_per_cutoff = F.sum("observed").over(Window.partitionBy("position"))
    totals = (
        union_all([observed_totals, active_counts])
        .groupBy("position", "level")
        .agg(
            *(
                expr(f"coalesce(sum({c}), 0) AS {c}")
                for c in ("observed", "present", "amount")
            )
        )
        .withColumn("filled", greatest(col("present") - observed_per_cutoff, lit(0)))
        .withColumn("customers", expr("observed + filled"))
    )
    return totals.filter("customers > 0").select(
        calendar.date_at("position").alias("corte_mes"),
        bands.label("level").alias("nivel"),
        "customers",
        "filled",
        col("amount").cast(MONEY_TOTAL_TYPE).alias("total_balance"),
        share_of_group_total("customers", "position"),
    )


def band_transitions(history: BalanceHistory) -> DataFrame:
    """Count the customers in each band-to-band transition at each cut-off."""
    transitions = (
        history.periods()
        .filter("level_before IS NOT NULL")
        .groupBy("position", "level_before", "level")
        .agg(expr("count(*) AS customers"))
    )
    return transitions.select(
        history.calendar.date_at("position").alias("corte_mes"),
        history.bands.label("level_before").alias("from_band"),
        history.bands.label("level").alias("to_band"),
        "customers",
        share_of_group_total("customers", "position", "level_before"),
    )


def compute_exit_rates(history: BalanceHistory) -> DataFrame:
    """Compute exit rates by band and number of consecutive cut-offs spent in that band.

    The last cut-off is excluded because exits after it are not yet known. Runs are pre-aggregated
    by length, so only that small table is exploded to one row per cut-off.
    """
    num_cutoffs = len(history.calendar)
    run_counts = (
        history.runs()
        .filter(f"start < {num_cutoffs}")
        .groupBy("state", expr(f"least(stop, {num_cutoffs - 1}) - start + 1 AS length"))
        .agg(
            expr("count(*) AS runs"),
            expr(f"count_if(stop = last_position AND stop < {num_cutoffs}) AS ended"),
        )
    )
    return (
        run_counts.select("*", expr("explode(sequence(1L, length)) AS racha"))
        .groupBy(history.bands.label("state").alias("nivel"), "racha")
        .agg(
            expr("sum(runs) AS observations"),
            expr("sum(if(racha = length, ended, 0)) AS exits"),
        )
        .withColumn("exit_rate", expr("exits / observations"))
    )


def compute_customer_lifetimes(balances: DataFrame, exits: DataFrame) -> DataFrame:
    """Return each customer's first balance date, exit date and streak eligibility status."""
    calendar = build_balance_calendar(balances)
    return _compute_active_periods(balances, exits, calendar, "full").selectExpr(
        CUSTOMER_ID,
        "first_period",
        "fecha_retiro",
        """CASE WHEN first_period IS NULL THEN 'no_balances'
                WHEN fecha_retiro IS NULL THEN 'no_exit'
                WHEN fecha_retiro < first_period THEN 'early_exit'
                ELSE 'included' END AS status""",
        "bigint(greatest(last_position - first_position + 1, 0)) AS periods",
    )


def cohort_retention(balances: DataFrame, exits: DataFrame) -> DataFrame:
    """Count the retained customers in each cohort at every cut-off from its start date onward.

    Each customer is counted once, at their last active cut-off. A reverse cumulative sum of those
    counts gives the number retained.
    """
    calendar = build_balance_calendar(balances)
    last_active_counts = (
        _compute_active_periods(balances, exits, calendar, "left")
        .filter("first_period IS NOT NULL")
        .groupBy("first_position", expr("last_position AS position"))
        .agg(expr("count(*) AS customers"))
    )
    window = Window.partitionBy("first_position").orderBy(desc("position"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    retention_intervals = last_active_counts.withColumns(
        {
            "cohort_size": F.sum("customers").over(unbounded_window),
            "staying": F.sum("customers").over(window),
            "since": greatest("first_position", lead("position").over(window) + 1),
            "through": when(
                lag("position").over(window).isNull(), len(calendar)
            ).otherwise(col("position")),
        }
    )
    cohort_cutoffs = retention_intervals.filter("since <= through").select(
        "*", expr("explode(sequence(since, through)) AS cutoff")
    )
    return cohort_cutoffs.select(
        calendar.date_at("first_position").alias("cohort"),
        calendar.date_at("cutoff").alias("corte_mes"),
        "cohort_size",
        expr("if(cutoff <= position, staying, 0) AS retained"),
    ).withColumn("share", expr("retained / cohort_size"))


def _compute_active_periods(
    balances: DataFrame, exits: DataFrame, calendar: Calendar, how: str
) -> DataFrame:
    """Return each customer's first balance date and exit date, with their calendar positions.

    For customers with no exit, ``last_position`` defaults to the end of the calendar.
    """
    first_periods = (
        balances.filter(f"{CUSTOMER_ID} IS NOT NULL")
        .groupBy(CUSTOMER_ID)
        .agg(F.min(parse_date("corte_mes")).alias("first_period"))
    )
    active_periods = first_periods.join(get_latest_exits(exits), CUSTOMER_ID, how)
    active_periods = calendar.locate(active_periods, "first_period", "first_position")
    active_periods = calendar.locate(active_periods, "fecha_retiro", "last_position")
    return active_periods.fillna({"last_position": len(calendar)})
