"""Customer spending reports, without join fan-out from duplicate customer or category rows.

A *purchase* is a transaction with a customer id and a transaction id, regardless of status.
Its category is the minimum name for its category code. Every report aggregates before ranking,
so a skewed customer or category contributes only a few rows to a window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_distinct, desc, expr, lag, trunc

from tarjetero.functions.numbers import MONEY_TOTAL_TYPE
from tarjetero.operators.categories import purchase_count_order
from tarjetero.operators.combine import lookup_join, splittable_join
from tarjetero.operators.history import BalanceHistory
from tarjetero.operators.periods import get_date_column, drop_null_dates
from tarjetero.operators.ranking import share_of_group_total, top_n
from tarjetero.operators.runs import (
    get_longest_runs,
    find_consecutive_runs,
    find_state_runs,
)
from tarjetero.schemas import CUSTOMER_ID

CATEGORY_COLUMN = "nombre_categoria"


def purchases(transactions: DataFrame) -> DataFrame:
    """Filter to purchases and add the parsed date as ``day`` (null if unparseable)."""
    purchases_df = transactions.filter(
        f"{CUSTOMER_ID} IS NOT NULL AND id_transaccion IS NOT NULL"
    )
    return purchases_df.withColumn(
        "day", get_date_column(purchases_df, "fecha_transaccion")
    )


def categorize_purchases(
    transactions: DataFrame, categories: DataFrame, *, keep_unknown: bool = False
) -> DataFrame:
    """Join each purchase to one category, dropping unmatched rows unless ``keep_unknown``."""
    category_lookup = (
        categories.filter(f"{CATEGORY_COLUMN} IS NOT NULL")
        .groupBy("codigo_categoria")
        .agg(F.min(CATEGORY_COLUMN).alias(CATEGORY_COLUMN))
    )
    join_type = "left" if keep_unknown else "inner"
    return lookup_join(
        purchases(transactions), category_lookup, "codigo_categoria", join_type
    )


def count_purchases(purchases_df: DataFrame, *keys: str) -> DataFrame:
    """Return the purchase count and latest purchase date for each group."""
    return purchases_df.groupBy(*keys).agg(
        expr("count(*) AS cantidad_compras"),
        expr("max(day) AS maxima_fecha_transaccion"),
    )


def get_favorite_categories(counts: DataFrame, *keys: str) -> DataFrame:
    """Return each group's most purchased category, breaking ties by latest date, then name."""
    return top_n(counts, keys, purchase_count_order(CATEGORY_COLUMN), 1).drop("ranking")


def totals_by_status(transactions: DataFrame) -> DataFrame:
    """Count and sum all transactions, including non-purchases, by category code and status."""
    return transactions.groupBy("codigo_categoria", "estado").agg(
        expr("count(*) AS row_count"),
        F.sum("valor_compra").cast(MONEY_TOTAL_TYPE).alias("total_value"),
    )


def top_categories_counted_once(
    customers: DataFrame, purchases_df: DataFrame, n: int = 2
) -> DataFrame:
    """Rank each customer's categories by the number of distinct transaction ids."""
    deduplicated = purchases_df.groupBy(
        CUSTOMER_ID, CATEGORY_COLUMN, "id_transaccion"
    ).agg(expr("max(day) AS day"))
    counts = count_purchases(deduplicated, CUSTOMER_ID, CATEGORY_COLUMN)
    top_categories = top_n(
        counts, [CUSTOMER_ID], purchase_count_order(CATEGORY_COLUMN), n
    )
    customer_keys = customers.selectExpr(
        CUSTOMER_ID, "lower(tipo_documento) AS tipo_documento"
    )
    return splittable_join(customer_keys.distinct(), top_categories, CUSTOMER_ID)


def top_categories_by_spend(purchases_df: DataFrame, n: int = 2) -> DataFrame:
    """Rank each customer id's categories by spend, with their share of its total spend."""
    category_spend = (
        purchases_df.filter("valor_compra > 0")
        .groupBy(CUSTOMER_ID, CATEGORY_COLUMN)
        .agg(
            F.sum("valor_compra").cast(MONEY_TOTAL_TYPE).alias("total_value"),
            expr("count(*) AS cantidad_compras"),
        )
        .select("*", share_of_group_total("total_value", CUSTOMER_ID))
    )
    return top_n(
        category_spend, [CUSTOMER_ID], [desc("total_value"), asc(CATEGORY_COLUMN)], n
    )


def top_categories_by_city(
    transactions: DataFrame, categories: DataFrame, n: int = 2
) -> DataFrame:
    """Rank the categories of each city. A code listed in several cities counts in each."""
    city_keys = ("departamento", "ciudad")
    city_categories = (
        categories.filter(f"ciudad IS NOT NULL AND {CATEGORY_COLUMN} IS NOT NULL")
        .select("codigo_categoria", *city_keys, CATEGORY_COLUMN)
        .distinct()
    )
    counts = (
        lookup_join(purchases(transactions), city_categories, "codigo_categoria")
        .groupBy(*city_keys, CATEGORY_COLUMN)
        .agg(
            expr("count(*) AS cantidad_compras"),
            count_distinct(CUSTOMER_ID).alias("customers"),
            expr("max(day) AS maxima_fecha_transaccion"),
        )
    )
    return top_n(counts, city_keys, purchase_count_order(CATEGORY_COLUMN), n)


def rank_top_customers(purchases_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers in each category by purchase count."""
    counts = count_purchases(purchases_df, CATEGORY_COLUMN, CUSTOMER_ID)
    return top_n(counts, [CATEGORY_COLUMN], purchase_count_order(CUSTOMER_ID), n)


def top_categories_by_band(
    purchases_df: DataFrame, history: BalanceHistory, n: int = 2
) -> DataFrame:
    """Rank categories per band, using the band at the last cut-off on or before each purchase.

    Purchases are pre-aggregated by cut-off to keep each customer's timeline small.
    """
    with_position = history.calendar.locate(
        drop_null_dates(purchases_df, "day"), "day", "position"
    )
    counts = (
        history.with_level(
            with_position.groupBy(CUSTOMER_ID, "position", CATEGORY_COLUMN).count()
        )
        .groupBy(history.bands.label("level").alias("nivel"), CATEGORY_COLUMN)
        .agg(F.sum("count").alias("cantidad_compras"))
    )
    return top_n(counts, ["nivel"], [desc("cantidad_compras"), asc(CATEGORY_COLUMN)], n)


def count_favorites_by_class(
    customers: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Count customer ids by class, card type and favorite category (null if they have none)."""
    group_keys = ("clasificacion", "tipo_tarjeta")
    cardholders = (
        customers.filter(f"{CUSTOMER_ID} IS NOT NULL")
        .select(CUSTOMER_ID, *group_keys)
        .distinct()
    )
    favorites = get_favorite_categories(
        count_purchases(purchases_df, CUSTOMER_ID, CATEGORY_COLUMN), CUSTOMER_ID
    )
    return (
        splittable_join(cardholders, favorites, CUSTOMER_ID, "left")
        .groupBy(*group_keys, CATEGORY_COLUMN)
        .agg(expr("count(*) AS customers"))
        .select("*", share_of_group_total("customers", *group_keys))
    )


def get_monthly_favorites(purchases_df: DataFrame) -> DataFrame:
    """Return each customer id's favorite category per active month, along with the previous one."""
    with_month = drop_null_dates(purchases_df, "day").withColumn(
        "month_start", trunc("day", "month")
    )
    # Repartition once so both windows, and any downstream window by customer, share one shuffle.
    counts = count_purchases(
        with_month, CUSTOMER_ID, "month_start", CATEGORY_COLUMN
    ).repartition(CUSTOMER_ID)
    customer_window = Window.partitionBy(CUSTOMER_ID).orderBy("month_start")
    return get_favorite_categories(counts, CUSTOMER_ID, "month_start").select(
        CUSTOMER_ID,
        "month_start",
        CATEGORY_COLUMN,
        "cantidad_compras",
        lag(CATEGORY_COLUMN).over(customer_window).alias("previous_category"),
    )


def find_favorite_streaks(purchases_df: DataFrame) -> DataFrame:
    """Find each customer id's longest run of consecutive months with the same favorite category."""
    monthly_favorites = get_monthly_favorites(purchases_df).selectExpr(
        CUSTOMER_ID,
        "year(month_start) * 12 + month(month_start) - 1 AS position",
        f"{CATEGORY_COLUMN} AS state",
    )
    return get_longest_runs(
        find_state_runs(monthly_favorites, CUSTOMER_ID), [CUSTOMER_ID]
    ).selectExpr(
        CUSTOMER_ID,
        "length AS racha",
        "make_date(int(start DIV 12), start % 12 + 1, 1) AS fecha_inicio",
        "make_date(int(stop DIV 12), stop % 12 + 1, 1) AS fecha_fin",
        f"state AS {CATEGORY_COLUMN}",
    )


def find_purchase_day_streaks(transactions: DataFrame) -> DataFrame:
    """Find each customer id's longest run of purchase days and longest gap between purchases."""
    dated_purchases = drop_null_dates(purchases(transactions), "day")
    purchase_days = dated_purchases.selectExpr(
        CUSTOMER_ID, "unix_date(day) AS position"
    )
    longest_runs = get_longest_runs(
        find_consecutive_runs(purchase_days, CUSTOMER_ID),
        [CUSTOMER_ID],
        active_days=expr("sum(stop - start + 1)"),
        longest_pause=expr("bigint(coalesce(max(pause), 0))"),
    )
    return longest_runs.selectExpr(
        CUSTOMER_ID,
        "length AS racha",
        "date_from_unix_date(start) AS fecha_inicio",
        "date_from_unix_date(stop) AS fecha_fin",
        "active_days",
        "longest_pause",
    )
