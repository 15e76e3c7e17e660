"""Test category ranking against hand-computed results, using synthetic customers."""

from datetime import date

import pytest

from tarjetero import category_report
from tarjetero.operators.categories import (
    get_top_n_candidates,
    find_join_fanout,
    rank_categories,
    find_ties_at_rank,
)
from tarjetero.plans import categories, categories_sql
from tarjetero.session import settings
from tarjetero.sources.tables import read_tables
from tests.support import assert_matches_sql, assert_rows, collect_rows, make_table_df

CUSTOMERS = [
    ("Ana", 1, "CC"),
    ("Beto", 2, "cc"),
    ("Carla", 2, "NIT"),
    ("Dario", 3, "CC"),
    ("Elena", 4, "Cc"),
]
TRANSACTIONS = [
    (1, 101, "2023-01-05", 10),
    (1, 102, "2023-02-05", 10),
    (1, 103, "2023-01-10", 20),
    (1, 104, "2023-03-01", 20),
    (1, 105, "2023-04-01", 99),
    (2, 106, "2023-01-20", 30),
    (2, 107, "0", 99),
    (4, 108, "2023-05-01", 10),
    (4, 108, "2023-05-01", 20),
    (9, None, "2023-06-01", 10),
]
CATEGORIES = [
    (10, "Comida", "Cali"),
    (20, "Ropa", "Cali"),
    (30, "Viajes", "Cali"),
    (30, "Viajes", "Pasto"),
]


@pytest.fixture(scope="module")
def tables(spark):
    dfs = {
        "clientes": make_table_df(spark, "clientes", CUSTOMERS),
        "transacciones": make_table_df(spark, "transacciones", TRANSACTIONS),
        "categorias_consumo": make_table_df(spark, "categorias_consumo", CATEGORIES),
    }
    for view_name, df in dfs.items():
        df.createOrReplaceTempView(view_name)
    return list(dfs.values())


def test_returns_top_two_categories_in_report_order(spark, tables):
    assert collect_rows(category_report(spark)) == [
        ("Ana", 1, "cc", "Ropa", 2, date(2023, 3, 1), 1),
        ("Ana", 1, "cc", "Comida", 2, date(2023, 2, 5), 2),
        ("Beto", 2, "cc", "Viajes", 2, date(2023, 1, 20), 1),
        ("Carla", 2, "nit", "Viajes", 2, date(2023, 1, 20), 1),
        ("Beto", 2, "cc", None, 1, None, 2),
        ("Carla", 2, "nit", None, 1, None, 2),
        ("Dario", 3, "cc", None, 0, None, 1),
        ("Elena", 4, "cc", "Comida", 1, date(2023, 5, 1), 1),
        ("Elena", 4, "cc", "Ropa", 1, date(2023, 5, 1), 2),
    ]


@pytest.mark.parametrize("comparison", ["=", ">="])
def test_rank_filter_returns_only_customers_with_third_category(
    spark, tables, comparison
):
    third_rank_df = category_report(spark, n=3, comparison=comparison)
    assert collect_rows(third_rank_df) == [
        ("Ana", 1, "cc", None, 1, date(2023, 4, 1), 3)
    ]


@pytest.mark.parametrize(
    "period, counts",
    [
        ({"start": "2023-01-20", "end": date(2023, 2, 5)}, [1, 2, 2, 0, 0]),
        ({"start": "2023-05-01"}, [0, 0, 0, 0, 1, 1]),
        ({"end": "2023-01-05"}, [1, 0, 0, 0, 0]),
    ],
)
def test_date_range_is_inclusive_and_keeps_all_customers(spark, tables, period, counts):
    assert [
        row.cantidad_compras for row in category_report(spark, **period).collect()
    ] == counts


def test_accepts_string_ids_and_date_typed_columns(spark, tables):
    customers_df, transactions_df, categories_df = tables
    customers_df = customers_df.withColumn(
        "identificacion", customers_df.identificacion.cast("string")
    )
    transactions_df = transactions_df.withColumns(
        {
            "identificacion": transactions_df.identificacion.cast("string"),
            "fecha_transaccion": transactions_df.fecha_transaccion.try_cast("date"),
        }
    )
    period = {"start": "2023-01-10", "end": "2023-04-01"}
    expected = [
        (name, str(key), *rest)
        for name, key, *rest in collect_rows(category_report(spark, **period))
    ]
    assert (
        collect_rows(
            rank_categories(customers_df, transactions_df, categories_df, **period)
        )
        == expected
    )


@pytest.mark.parametrize(
    "arguments", [{"n": 0}, {"comparison": "<"}, {"start": "5/12/2022"}]
)
def test_rejects_invalid_arguments(spark, tables, arguments):
    with pytest.raises(ValueError):
        category_report(spark, **arguments)


def test_join_fanout_reports_shared_customer_id(tables):
    assert_rows(find_join_fanout(*tables), [(2, 2, 2, 6)])


def test_rows_are_sorted_by_id_then_rank(spark, sample):
    rows = categories.categories_from_rank(spark, sample).collect()
    sort_keys = [
        (row.identificacion is None, row.identificacion, row.ranking) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_splitting_skewed_customer_key_across_tasks_preserves_ranks(spark, awkward):
    source_dfs = read_tables(
        spark, awkward, "clientes", "transacciones", "categorias_consumo"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_categories(*source_dfs, comparison=">=", names_per_task=1)
    assert_matches_sql(ranked_df, categories_sql.CATEGORIES_FROM_RANK, awkward)


def test_detects_category_tie_despite_customer_name_variants(spark):
    customers_df = make_table_df(
        spark, "clientes", [(name, 1, "CC") for name in ("Ana", "ANA", "Anna")]
    )
    transactions_df = make_table_df(
        spark, "transacciones", [(1, 1, "2023-01-05", 10), (1, 2, "2023-01-05", 20)]
    )
    categories_df = make_table_df(
        spark, "categorias_consumo", [(10, "Cine"), (20, "Ropa")]
    )
    expected_tie = (1, "cc", 1, date(2023, 1, 5), "Cine", "Ropa")
    assert_rows(
        find_ties_at_rank(customers_df, transactions_df, categories_df), [expected_tie]
    )


def test_prunes_names_of_skewed_id_to_top_n_candidates(spark):
    skewed_rows = [(f"name {i:03}", 1, "CC") for i in (*range(500), 499)]
    expected = [
        ("name 000", 1, "cc", 1),
        ("name 001", 1, "cc", 1),
        ("name 499", 1, "cc", 2),
    ]
    assert_rows(
        get_top_n_candidates(make_table_df(spark, "clientes", skewed_rows), 2), expected
    )
