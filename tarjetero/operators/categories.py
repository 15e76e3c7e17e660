"""Ranking of each customer's spending categories.

The ranking is defined on the join of customers, transactions and categories: a transaction
matches every customer row with its id, and duplicate customer or category rows multiply the
counts. That join is never materialised for the ranking. Instead, duplicates become weights,
transactions are pre-aggregated by id and category before any shuffle, and the weights are applied
afterwards. Even a hot key with a third of all transactions reduces to one row per category.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    struct,
)

from tarjetero.operators.combine import lookup_join, splittable_join, union_all
from tarjetero.operators.hot_keys import salted_join
from tarjetero.operators.periods import get_date_column, filter_by_date_range
from tarjetero.operators.ranking import (
    is_trimmed_early,
    filter_by_rank,
    rank_large_groups,
    rank_rows,
    top_n,
)
from tarjetero.schemas import CUSTOMER_ID

CUSTOMER_KEY = (CUSTOMER_ID, "tipo_documento")
COUNT_KEY = ("nombre", *CUSTOMER_KEY, "nombre_categoria")
RANKING_COLUMNS = (
    *COUNT_KEY,
    "cantidad_compras",
    "maxima_fecha_transaccion",
    "ranking",
)


def rank_categories(
    customers: DataFrame,
    transactions: DataFrame,
    categories: DataFrame,
    *,
    n: int = 2,
    comparison: str = "<=",
    start: date | str | None = None,
    end: date | str | None = None,
    names_per_task: int = 10_000,
) -> DataFrame:
    """Rank each customer's categories by purchase count, then recency, and filter by rank.

    Customers are keyed by id and lower-cased document type. A customer without transactions gets
    a single row with count 0, and unknown codes are grouped under a null category. ``comparison``
    (``<=``, ``=`` or ``>=``) and ``n`` select the ranks; ``start`` and ``end`` are inclusive
    bounds on the purchase date. The result is sorted by id, then rank.

    When full rankings are needed and a customer key has more than ``names_per_task`` rows, as
    a null or placeholder id may, the ranking is distributed across multiple tasks.
    """
    if start is not None or end is not None:
        transactions = filter_by_date_range(
            transactions, "fecha_transaccion", start, end
        )
    counts = count_by_category(transactions, categories)
    joined = join_customer_counts(customers, counts, "left")
    has_limit_pushdown = comparison != ">=" and is_trimmed_early(joined, n)
    fits_one_task = has_limit_pushdown or not _has_hot_key(customers, names_per_task)
    rank_fn = rank_rows if fits_one_task else rank_large_groups
    return format_ranking_report(
        filter_by_rank(rank_fn(joined, CUSTOMER_KEY, ranking_order()), comparison, n)
    )


def count_by_category(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Count purchases by customer id and category name, once per matching category row.

    ``transactions`` may be a streaming DataFrame.
    """
    category_weights = categories.groupBy("codigo_categoria", "nombre_categoria").agg(
        expr("count(*) AS listings")
    )
    valid_transactions = transactions.filter(f"{CUSTOMER_ID} IS NOT NULL")
    return (
        lookup_join(valid_transactions, category_weights, "codigo_categoria", "left")
        .groupBy(CUSTOMER_ID, "nombre_categoria")
        .agg(
            expr(
                "sum(if(id_transaccion IS NULL, 0, coalesce(listings, 1))) AS purchases"
            ),
            F.max(get_date_column(valid_transactions, "fecha_transaccion")).alias(
                "maxima_fecha_transaccion"
            ),
        )
    )


def get_top_n_candidates(customers: DataFrame, n: int) -> DataFrame:
    """Return the names that can reach a customer's top ``n`` ranks, weighted by ``copies``.

    A customer's names with equal ``copies`` always tie, and ties are broken by name. Only the
    first ``n`` of them are needed, which reduces an id shared by many names to a few rows.
    """
    partition_cols = [*CUSTOMER_KEY, "copies"]
    return top_n(
        _count_customer_duplicates(customers),
        partition_cols,
        [asc_nulls_last("nombre")],
        n,
    ).drop("ranking")


def join_customer_counts(
    customers: DataFrame, counts: DataFrame, how: str, *, weighted: bool = False
) -> DataFrame:
    """Join customers to ``count_by_category`` output, multiplying counts by their ``copies``.

    With ``how="left"``, a customer without transactions gets one row with ``active`` false.
    Set ``weighted`` if ``customers`` already has ``copies``, e.g. from ``get_top_n_candidates``.
    """
    weighted_customers = (
        customers if weighted else _count_customer_duplicates(customers)
    )
    return splittable_join(weighted_customers, counts, CUSTOMER_ID, how).selectExpr(
        *COUNT_KEY,
        "copies * coalesce(purchases, 0) AS cantidad_compras",
        "maxima_fecha_transaccion",
        "purchases IS NOT NULL AS active",
    )


def purchase_count_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order: purchase count, then recency, then ``tie_breakers``, nulls last."""
    return [
        desc("cantidad_compras"),
        desc_nulls_last("maxima_fecha_transaccion"),
        *map(asc_nulls_last, tie_breakers),
    ]


def ranking_order() -> list[Column]:
    """Return the sort order within a customer key, which may have several names."""
    return purchase_count_order("nombre_categoria", "nombre")


def format_ranking_report(ranked: DataFrame) -> DataFrame:
    """Select the report columns and sort by id, then rank."""
    return ranked.select(*RANKING_COLUMNS).orderBy(
        *map(asc_nulls_last, (CUSTOMER_ID, "ranking", "tipo_documento"))
    )


def find_ties_at_rank(
    customers: DataFrame, transactions: DataFrame, categories: DataFrame, n: int = 2
) -> DataFrame:
    """Find ties at rank ``n`` broken by category name, with the kept and dropped categories.

    A customer with several names has one row per name, so the highest-ranked dropped category
    is not necessarily at rank ``n + 1``.
    """
    joined = join_customer_counts(
        customers, count_by_category(transactions, categories), "inner"
    )
    score = struct(*CUSTOMER_KEY, "cantidad_compras", "maxima_fecha_transaccion").alias(
        "score"
    )
    nth_ranked = top_n(joined, CUSTOMER_KEY, ranking_order(), n).filter(
        f"ranking = {n}"
    )
    kept_categories = nth_ranked.select(
        score, expr("nombre_categoria AS kept_category")
    )
    return (
        splittable_join(
            joined.select(score, "nombre_categoria").distinct(),
            kept_categories,
            "score",
        )
        .filter("coalesce(nombre_categoria > kept_category, kept_category IS NOT NULL)")
        .groupBy("score", "kept_category")
        .agg(expr("min(nombre_categoria) AS dropped_category"))
        .select("score.*", "kept_category", "dropped_category")
    )


def get_purchase_details(
    customers: DataFrame, transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the row-level join underlying the ranking, with each purchase's amount and city.

    A hot key on the nullable side of an outer join cannot be split, so this uses a salted inner
    join and then appends the customers without transactions.
    """
    normalized_customers = _select_customer_columns(customers)
    valid_transactions = transactions.filter(f"{CUSTOMER_ID} IS NOT NULL")
    parsed = valid_transactions.withColumn(
        "fecha_transaccion", get_date_column(valid_transactions, "fecha_transaccion")
    )
    joined = salted_join(parsed.drop("estado"), normalized_customers, CUSTOMER_ID)
    enriched = lookup_join(joined, categories, "codigo_categoria", "left")
    unmatched = splittable_join(
        normalized_customers,
        valid_transactions.select(CUSTOMER_ID).distinct(),
        CUSTOMER_ID,
        "left_anti",
    )
    return union_all([enriched, unmatched]).select(
        "nombre",
        *CUSTOMER_KEY,
        "fecha_transaccion",
        "id_transaccion",
        "valor_compra",
        "nombre_categoria",
        "ciudad",
    )


def find_join_fanout(
    customers: DataFrame, transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find the ids overcounted by join fan-out, with their actual and inflated purchase counts."""
    category_weights = categories.groupBy("codigo_categoria").agg(
        expr("count(*) AS listings")
    )
    valid_transactions = transactions.filter("id_transaccion IS NOT NULL")
    purchase_counts = (
        lookup_join(valid_transactions, category_weights, "codigo_categoria", "left")
        .groupBy(CUSTOMER_ID)
        .agg(
            expr("count(*) AS purchases"), expr("sum(coalesce(listings, 1)) AS listed")
        )
    )
    return (
        customers.groupBy(CUSTOMER_ID)
        .agg(expr("count(*) AS customer_rows"))
        .join(purchase_counts, CUSTOMER_ID)
        .selectExpr(
            CUSTOMER_ID,
            "customer_rows",
            "purchases",
            "customer_rows * listed AS counted",
        )
        .filter("counted > purchases")
    )


def _select_customer_columns(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "nombre", CUSTOMER_ID, "lower(tipo_documento) AS tipo_documento"
    )


def _count_customer_duplicates(customers: DataFrame) -> DataFrame:
    normalized_customers = _select_customer_columns(customers)
    return normalized_customers.groupBy("nombre", *CUSTOMER_KEY).agg(
        expr("count(*) AS copies")
    )


def _has_hot_key(customers: DataFrame, threshold: int) -> bool:
    key_counts = _select_customer_columns(customers).groupBy(*CUSTOMER_KEY).count()
    return not key_counts.filter(col("count") > threshold).isEmpty()
