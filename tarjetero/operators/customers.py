"""Customer-level reports that combine purchases and balances."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from tarjetero.folders import stage
from tarjetero.functions.numbers import MONEY_TOTAL_TYPE
from tarjetero.operators.categories import purchase_count_order
from tarjetero.operators.combine import TASK_ROWS, union_all
from tarjetero.operators.history import (
    BalanceHistory,
    filter_valid_balances,
    get_latest_exits,
)
from tarjetero.operators.hot_keys import salted_join
from tarjetero.operators.periods import drop_null_dates
from tarjetero.operators.ranking import top_n
from tarjetero.operators.spending import (
    CATEGORY_COLUMN,
    categorize_purchases,
    count_purchases,
    purchases,
)
from tarjetero.operators.streaks import find_longest_streaks
from tarjetero.operators.task_size import override_shuffle_partitions, small_scans
from tarjetero.schemas import CUSTOMER_ID


def summarize_customers(
    customers: DataFrame,
    transactions: DataFrame,
    categories: DataFrame,
    history: BalanceHistory,
) -> DataFrame:
    """Give one row for each customer id: its purchases, favourite category and longest streak."""
    categorized = categorize_purchases(transactions, categories, keep_unknown=True)
    counts = count_purchases(categorized, CUSTOMER_ID, CATEGORY_COLUMN).withColumn(
        "purchases", F.sum("cantidad_compras").over(Window.partitionBy(CUSTOMER_ID))
    )
    category_order = [isnull(CATEGORY_COLUMN), *purchase_count_order(CATEGORY_COLUMN)]
    return (
        customers.filter(f"{CUSTOMER_ID} IS NOT NULL")
        .select(CUSTOMER_ID)
        .distinct()
        .join(top_n(counts, [CUSTOMER_ID], category_order, 1), CUSTOMER_ID, "left")
        .selectExpr(
            CUSTOMER_ID,
            "coalesce(purchases, 0) AS purchases",
            CATEGORY_COLUMN,
            f"if({CATEGORY_COLUMN} IS NULL, 0, cantidad_compras) AS cantidad_compras",
        )
        .join(find_longest_streaks(history), CUSTOMER_ID, "left")
    )


def activity_after_exit(
    exits: DataFrame, transactions: DataFrame, balances: DataFrame
) -> DataFrame:
    """Aggregate the purchases and balances dated after each customer's latest exit.

    The report is computed eagerly, with the number of shuffle partitions based on the row count.
    """
    transactions = transactions.select(
        CUSTOMER_ID, "id_transaccion", "fecha_transaccion", "valor_compra"
    )
    with small_scans(exits, transactions, balances) as (tables, row_counts):
        with override_shuffle_partitions(
            exits.sparkSession, ceil(sum(row_counts) / TASK_ROWS)
        ):
            return stage(_summarize_post_exit_activity(*tables))


def _summarize_post_exit_activity(
    exits: DataFrame, transactions: DataFrame, balances: DataFrame
) -> DataFrame:
    latest_exits = get_latest_exits(exits).filter("fecha_retiro IS NOT NULL")
    activity = union_all(
        [
            drop_null_dates(purchases(transactions), "day").select(
                CUSTOMER_ID, "day", "valor_compra"
            ),
            filter_valid_balances(balances).selectExpr(
                CUSTOMER_ID, "corte_mes AS day", "corte_mes"
            ),
        ]
    )
    return (
        salted_join(activity, latest_exits, CUSTOMER_ID)
        .filter("day > fecha_retiro")
        .groupBy(CUSTOMER_ID, "fecha_retiro")
        .agg(
            expr("count_if(corte_mes IS NULL) AS purchases"),
            expr("coalesce(sum(valor_compra), 0)")
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_value"),
            expr("count(DISTINCT corte_mes) AS balance_periods"),
            expr("max(day) AS last_activity"),
        )
    )
