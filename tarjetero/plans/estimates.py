"""Approximate aggregation and machine learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.models.exit_risk import score_exit_risk
from tarjetero.models.projection import project_band_distribution
from tarjetero.models.segments import segment_customers
from tarjetero.models.suggestions import suggest_categories
from tarjetero.operators import sketches
from tarjetero.operators.hot_keys import find_frequent_values
from tarjetero.operators.periods import filter_by_date_range
from tarjetero.operators.spending import categorize_purchases
from tarjetero.plans.inputs import read_history, read_purchases
from tarjetero.schemas import CUSTOMER_ID
from tarjetero.sinks.catalog import qualify_job_table, replace_table
from tarjetero.sources.tables import read_table, read_tables

# Default cut-off date (inclusive) for model training data.
MODEL_CUTOFF = "2024-06-30"


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per cut-off, to check whether the band thresholds still fit.

    ``pct`` takes the values 10, 25, 50, 75, 90 and 99 for each cut-off. Each ``saldo`` is an
    observed customer balance, with no interpolation.
    """
    return sketches.estimate_balance_quantiles(read_table(spark, data_dir, "rachas"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of each category's buyers and use them to estimate its reach.

    Overwrites ``tarjetero.monthly_reach``. ``period`` is a month, a year or ``all``. Purchase
    counts are exact; the distinct ``customers`` count has a standard error under 1%.
    """
    monthly_sketches = sketches.sketch_monthly_reach(read_purchases(spark, data_dir))
    stored = replace_table(
        monthly_sketches, qualify_job_table(spark, "monthly_reach"), compute_stats=False
    )
    return sketches.roll_up_reach(stored)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the customer ids and category codes in the transactions.

    A key is listed if its ``estimated_rows`` is at least 0.4% of the total row count.
    """
    transactions = read_table(spark, data_dir, "transacciones")
    return find_frequent_values(transactions, [CUSTOMER_ID, "codigo_categoria"])


def band_mix_projection(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project the distribution of customers across bands from historical band transitions.

    Step 0 is the distribution at the latest cut-off, and each step advances by one cut-off.
    """
    return project_band_distribution(read_history(spark, data_dir), steps)


def exit_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: str = MODEL_CUTOFF
) -> DataFrame:
    """Score the six-month churn risk of each customer who is active at the cut-off.

    ``risk`` is a probability from a model trained only on data available as of the cut-off.
    ``exited`` is the actual outcome, for backtesting.
    """
    tables = read_tables(spark, data_dir, "rachas", "retiros", "transacciones")
    return score_exit_risk(*tables, cutoff)


def spending_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster customers into segments by their share of purchases in each category.

    ``distance`` measures how far a customer's category shares are from the segment centroid.
    """
    return segment_customers(read_purchases(spark, data_dir), segments)


def next_category_suggestions(
    spark: SparkSession, data_dir: str, n: int = 3, cutoff: str = MODEL_CUTOFF
) -> DataFrame:
    """Recommend categories that are new to each customer, based on purchases up to the cut-off."""
    transactions, categories = read_tables(
        spark, data_dir, "transacciones", "categorias_consumo"
    )
    training_transactions = filter_by_date_range(
        transactions, "fecha_transaccion", end=cutoff
    )
    return suggest_categories(
        categorize_purchases(training_transactions, categories), n
    )
