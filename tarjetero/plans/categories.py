"""Jobs that report on customer purchases and spending categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarjetero.operators import categories, spending
from tarjetero.plans.inputs import read_history, read_purchases
from tarjetero.reports import category_report
from tarjetero.sources.tables import read_table, read_tables, register_views

# Default reporting period; both dates are inclusive.
PERIOD_START = "2022-12-05"
PERIOD_END = "2024-12-25"

_TABLES = ("clientes", "transacciones", "categorias_consumo")


def top_categories(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Find each customer's most frequent spending categories.

    ``cantidad_compras`` is the purchase count and ``maxima_fecha_transaccion`` is the latest
    purchase date. See ``rank_categories`` for the ranking rules.
    """
    return category_report(spark, *register_views(spark, data_dir, *_TABLES), n=n)


def top_categories_date_range(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Find each customer's most frequent spending categories within a date range.

    Undated purchases are excluded. Customers with no purchases in the range are kept with count 0.
    """
    views = register_views(spark, data_dir, *_TABLES)
    return category_report(spark, *views, n=n, start=start, end=end)


def category_at_rank(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each customer's category at rank ``n``."""
    return category_report(
        spark, *register_views(spark, data_dir, *_TABLES), n=n, comparison="="
    )


def categories_from_rank(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each customer's categories from rank ``n`` onwards."""
    return category_report(
        spark, *register_views(spark, data_dir, *_TABLES), n=n, comparison=">="
    )


def customer_purchase_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined customer, transaction and category rows used for the ranking.

    Use it to trace a count to its purchases. Duplicates and customers without purchases are kept.
    """
    return categories.get_purchase_details(*read_tables(spark, data_dir, *_TABLES))


def join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose purchase counts are inflated by duplicate customer or category rows.

    ``purchases`` is the actual count, and ``counted`` is the ranking's total after join fan-out.
    """
    return categories.find_join_fanout(*read_tables(spark, data_dir, *_TABLES))


def ranking_ties(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Find customers whose category at rank ``n`` ties on count and date with an excluded one."""
    return categories.find_ties_at_rank(*read_tables(spark, data_dir, *_TABLES), n)


def top_categories_counted_once(
    spark: SparkSession, data_dir: str, n: int = 2
) -> DataFrame:
    """Rank each customer's categories without counting duplicate rows from any input table."""
    customers = read_table(spark, data_dir, "clientes")
    return spending.top_categories_counted_once(
        customers, read_purchases(spark, data_dir), n
    )


def top_categories_by_spend(
    spark: SparkSession, data_dir: str, n: int = 2
) -> DataFrame:
    """Find each customer id's top categories by spend, with their share of its total spend.

    Only positive amounts are included, so refunds do not reduce the totals.
    """
    return spending.top_categories_by_spend(read_purchases(spark, data_dir), n)


def top_categories_by_city(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Find the most frequent spending categories in each city.

    Cities with the same name in different regions are ranked separately. ``customers`` is the
    distinct customer count.
    """
    tables = read_tables(spark, data_dir, "transacciones", "categorias_consumo")
    return spending.top_categories_by_city(*tables, n)


def top_categories_by_band(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Find the most frequent spending categories in each balance band.

    Each purchase is assigned the customer's band at the last cut-off on or before its date.
    """
    purchases_df = read_purchases(spark, data_dir)
    history = read_history(spark, data_dir)
    return spending.top_categories_by_band(purchases_df, history, n)


def top_customers_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Find the top ``n`` customers in each category by purchase count."""
    return spending.rank_top_customers(read_purchases(spark, data_dir), n)


def favorite_categories_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by class, card type and favorite category.

    Customers without purchases have a null category. ``share`` is relative to the total for the
    class and card type.
    """
    customers = read_table(spark, data_dir, "clientes")
    return spending.count_favorites_by_class(customers, read_purchases(spark, data_dir))


def monthly_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favorite category per month, to track changes over time.

    ``previous_category`` is the favorite from the customer's previous month with purchases.
    """
    return spending.get_monthly_favorites(read_purchases(spark, data_dir))


def favorite_category_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure loyalty as each customer's longest run of months with the same favorite category.

    A month without purchases ends a run. ``racha`` is the length in months, and ties resolve to
    the latest run.
    """
    return spending.find_favorite_streaks(read_purchases(spark, data_dir))


def purchase_day_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest run of consecutive purchase days and longest inactivity gap.

    ``racha`` is the run length, ``active_days`` counts all days with a purchase, and
    ``longest_pause`` is the maximum number of inactive days between purchases.
    """
    return spending.find_purchase_day_streaks(
        read_table(spark, data_dir, "transacciones")
    )
