"""Jobs that report on monthly balances, balance bands and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.operators import portfolio, streaks
from tarjetero.plans.inputs import read_history
from tarjetero.reports import streak_report
from tarjetero.sources.tables import read_tables, register_views

_TABLES = ("rachas", "retiros")


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest streak in one balance band of each customer who has an exit date.

    ``racha`` counts the cut-offs from ``fecha_inicio`` through ``fecha_fin``, and ``nivel`` is the
    band. A cut-off without a balance is in the lowest band, and the latest streak wins a tie.
    """
    return streak_report(spark, *register_views(spark, data_dir, *_TABLES))


def longest_streak_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2023-03-05"
) -> DataFrame:
    """Find those longest streaks as they stood on a given date."""
    return streak_report(spark, *register_views(spark, data_dir, *_TABLES), as_of=as_of)


def longest_streak_with_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest streak of every customer, including those who never left."""
    return streak_report(
        spark, *register_views(spark, data_dir, *_TABLES), keep_active=True
    )


def longest_streak_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest streak in every band, so empty months hide no other.

    ``runs`` counts how often the customer entered the band, and ``periods`` all their cut-offs in
    it.
    """
    return streaks.find_longest_streaks_per_band(read_history(spark, data_dir))


def current_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's current streak and previous band."""
    return streaks.find_current_streaks(read_history(spark, data_dir))


def band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled monthly bands used by ``longest_streak``, with their run numbers.

    ``observed`` is false for gap-filled months. ``period_number`` numbers a customer's cut-offs
    from 1, and ``ranking_rachas`` is the running count of band changes.
    """
    return streaks.label_periods(read_history(spark, data_dir, keep_active=False))


def band_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate runs for ``longest_streak``.

    ``ranking_rachas`` numbers a customer's runs from 0, and ``conteo`` is the run length.
    """
    return streaks.get_band_runs(read_history(spark, data_dir, keep_active=False))


def balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges where a customer has no balance and defaults to the lowest band.

    ``reaches_end`` flags gaps that extend to the end of the customer's history.
    """
    return streaks.balance_gaps(read_history(spark, data_dir))


def customer_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first balance date, exit date and streak report inclusion status.

    ``status`` is ``included``, ``no_balances``, ``no_exit`` or ``early_exit``, and ``periods``
    counts the cut-offs in the customer's lifetime.
    """
    return portfolio.compute_customer_lifetimes(*read_tables(spark, data_dir, *_TABLES))


def band_mix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of customers and balances across bands at each cut-off.

    ``filled`` counts customers who default to the lowest band because they have no balance row.
    """
    return portfolio.compute_band_distribution(*read_tables(spark, data_dir, *_TABLES))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by band transition between consecutive cut-offs.

    Includes same-band transitions, but not customer entries or exits. ``share`` is relative to
    the ``from_band`` total.
    """
    return portfolio.band_transitions(read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by cohort.

    Each ``cohort`` is identified by its first cut-off and has one row per cut-off from then on.
    """
    return portfolio.cohort_retention(*read_tables(spark, data_dir, *_TABLES))


def exit_rate_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer exit (churn) rate by band and streak length.

    ``observations`` counts how often a customer reached ``racha`` consecutive cut-offs in the
    band, and ``exits`` counts how often their history ended at that point.
    """
    return portfolio.compute_exit_rates(read_history(spark, data_dir))
