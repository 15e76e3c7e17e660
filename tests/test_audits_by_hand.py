"""Test audits against hand-computed results, using synthetic tables with data quality issues."""

from datetime import date

import pytest

from tarjetero.cli import get_builtin_jobs
from tests.awkward_data import write_tables
from tests.support import assert_rows

TABLES = {
    "clientes": [
        ("Ana", 1, "CC", "joven", "debito", "2020-05-01", "activa"),
        ("Anna", 1, "cc", "joven", "debito", "0", "activa"),
        (None, 2, "TI", None, "debito", "7/3/2021", "inativa"),
    ],
    "categorias_consumo": [
        (10, "Cine", "Armenia", "Quindío"),
        (10, "Teatro", "Armenia", "Antioquia"),
        (None, "Cine", "Cali", None),
    ],
    "transacciones": [
        (1, 101, "2023-02-01", 10, "aprobada", 9),
        (9, 101, "2023-02-03 10:00:00", 30, "rechazada", 100),
        (9, 102, "2023-02-30", None, "aprobada", -5),
        (None, None, None, 10, None, None),
    ],
    "rachas": [
        (1, "2023-01-31", 299_999),
        (1, "2023-01-31", 300_000),
        (1, "2023-03-15", 0),
        (8, "2023-03-31", 0),
        (8, "2023-03-31", 0),
        (None, "0", 0),
    ],
    "retiros": [(1, "2023-04-01"), (1, "2023-05-01"), (2, None)],
}


def day(month, day_of_month):
    return date(2023, month, day_of_month)


def make_filled_checks(**non_null_counts):
    return [
        ("filled", column, None, count) for column, count in non_null_counts.items()
    ]


def domain(column, value_counts, check="domain"):
    return [(check, column, value, count) for value, count in value_counts.items()]


EXPECTED = {
    "audit_customers": [
        ("rows", None, None, 3),
        *make_filled_checks(
            nombre=2,
            identificacion=3,
            tipo_documento=3,
            clasificacion=2,
            tipo_tarjeta=3,
        ),
        *make_filled_checks(fecha_apertura_tarjeta=3, estado_tarjeta=3),
        *domain("tipo_documento", {"CC": 1, "cc": 1, "TI": 1}),
        *domain("tipo_documento", {"cc": 2, "ti": 1}, "lowered"),
        *domain("clasificacion", {"joven": 2, None: 1}),
        *domain("tipo_tarjeta", {"debito": 3}),
        *domain("estado_tarjeta", {"activa": 2, "inativa": 1}),
        ("min", "fecha_apertura_tarjeta", "0", None),
        ("max", "fecha_apertura_tarjeta", "7/3/2021", None),
        ("max_names", "identificacion", None, 2),
        ("max_names", "identificacion,tipo_documento", None, 1),
    ],
    "audit_transactions": [
        ("rows", None, None, 4),
        *make_filled_checks(identificacion=3, id_transaccion=3, fecha_transaccion=3),
        *make_filled_checks(codigo_categoria=3, estado=3, valor_compra=3),
        *domain("estado", {"aprobada": 2, "rechazada": 1, None: 1}),
        ("min", "fecha_transaccion", "2023-02-01", None),
        ("max", "fecha_transaccion", "2023-02-30", None),
        ("min", "valor_compra", "-5.00000", None),
        ("max", "valor_compra", "100.00000", None),
        ("distinct", "id_transaccion", None, 2),
    ],
    "audit_categories": [
        ("rows", None, None, 3),
        *make_filled_checks(
            codigo_categoria=2, nombre_categoria=3, ciudad=3, departamento=2
        ),
        *domain("nombre_categoria", {"Cine": 2, "Teatro": 1}),
        *domain("ciudad", {"Armenia": 2, "Cali": 1}),
        *domain("departamento", {"Quindío": 1, "Antioquia": 1, None: 1}),
        ("max_names", "codigo_categoria", None, 2),
    ],
    "audit_balances_and_exits": [
        ("rachas", 6, 1, 1, 3, 2, 1, day(1, 31), day(3, 31)),
        ("retiros", 3, 0, 1, 1, 1, 1, day(4, 1), day(5, 1)),
    ],
    "names_per_id": [(1, 2, 1), (2, 0, 1)],
    "repeated_transaction_ids": [(101, 2, 2, 2)],
    "dependency_violations": [
        ("customer_name", "1", "cc", 2, "Ana", "Anna"),
        ("code_name", "10", None, 2, "Cine", "Teatro"),
        ("city_region", "Armenia", None, 2, "Antioquia", "Quindío"),
    ],
    "orphan_keys": [
        ("transaction_customer", 9, 2),
        ("transaction_customer", None, 1),
        ("transaction_category", 30, 1),
        ("transaction_category", None, 1),
        ("balance_customer", 8, 2),
        ("balance_customer", None, 1),
        ("exit_balance", 2, 1),
    ],
    "balance_calendar_coverage": [
        (day(1, 1), 1, 2, 1, 0),
        (day(2, 1), 0, 0, 0, 0),
        (day(3, 1), 2, 3, 2, 1),
    ],
    "restated_balances": [(1, day(1, 31), 299_999, 300_000, "N0", "N1")],
    "date_text_quality": [
        ("fecha_apertura_tarjeta", "date", 1, date(2020, 5, 1), date(2020, 5, 1)),
        ("fecha_apertura_tarjeta", "zero", 1, None, None),
        ("fecha_apertura_tarjeta", "day_first", 1, None, None),
        ("fecha_transaccion", "date", 1, day(2, 1), day(2, 1)),
        ("fecha_transaccion", "timestamp", 1, day(2, 3), day(2, 3)),
        ("fecha_transaccion", "other", 1, None, None),
        ("fecha_transaccion", "missing", 1, None, None),
        ("corte_mes", "date", 5, day(1, 31), day(3, 31)),
        ("corte_mes", "zero", 1, None, None),
        ("fecha_retiro", "date", 2, day(4, 1), day(5, 1)),
        ("fecha_retiro", "missing", 1, None, None),
    ],
}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("faulty"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_audit_returns_expected_rows(spark, faulty, job):
    assert_rows(get_builtin_jobs()[job](spark, faulty), EXPECTED[job])
