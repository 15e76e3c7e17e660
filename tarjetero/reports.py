"""Category ranking and balance streak reports over catalog tables or views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.operators.categories import rank_categories
from tarjetero.operators.history import build_balance_history
from tarjetero.operators.streaks import find_longest_streaks


def category_report(
    spark: SparkSession,
    customers: str = "clientes",
    transactions: str = "transacciones",
    categories: str = "categorias_consumo",
    *,
    n: int = 2,
    comparison: str = "<=",
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Rank each customer's spending categories, ordered by customer ID and then rank.

    ``comparison`` keeps the ranks up to (``<=``), at (``=``) or from (``>=``) ``n``. ``start``
    and ``end`` filter the purchases to an inclusive date range.
    """
    tables = map(spark.table, (customers, transactions, categories))
    return rank_categories(*tables, n=n, comparison=comparison, start=start, end=end)


def streak_report(
    spark: SparkSession,
    balances: str = "rachas",
    exits: str = "retiros",
    *,
    as_of: date | str | None = None,
    keep_active: bool = False,
    bands: Bands = BALANCE_BANDS,
) -> DataFrame:
    """Find each customer's longest streak of cut-offs in one balance band.

    ``as_of`` ignores the cut-offs after that date. Customers without an exit date are reported
    only with ``keep_active``.
    """
    tables = map(spark.table, (balances, exits))
    history_df = build_balance_history(
        *tables, as_of=as_of, keep_active=keep_active, bands=bands
    )
    return find_longest_streaks(history_df)
