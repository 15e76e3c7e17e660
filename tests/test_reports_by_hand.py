"""Tests for reports on three synthetic customers, with hand-computed expected rows."""

from datetime import date

import pytest

from tarjetero.cli import get_builtin_jobs
from tests.awkward_data import write_tables
from tests.support import assert_rows

TABLES = {
    "clientes": [
        ("Ana", 1, "CC", "joven", "debito"),
        ("Ana", 1, "CC", "joven", "debito"),
        ("Beto", 2, "CC", "joven", "debito"),
        ("Cora", 3, "TI", "senior", "credito"),
        ("Cora Paz", 3, "CC", "senior", "credito"),
    ],
    "categorias_consumo": [
        (10, "Cine", "Cali", "Valle"),
        (20, "Ropa", "Cali", "Valle"),
        (20, "Ropa", "Pasto", "Nariño"),
    ],
    "transacciones": [
        (1, 101, "2023-02-01", 10, "aprobada", 10),
        (1, 102, "2023-02-02", 10, "aprobada", 10),
        (1, 102, "2023-02-02", 10, "aprobada", 10),
        (1, 103, "2023-03-05", 20, "aprobada", 70),
        (1, 104, "2023-04-01", 20, "aprobada", -5),
        (2, 201, "2023-04-02", 20, "aprobada", 40),
    ],
    "rachas": [
        (1, "2023-01-31", 400_000),
        (1, "2023-02-28", 2_000_000),
        (1, "2023-04-30", 2_000_000),
        (2, "2023-02-28", 400_000),
        (2, "2023-03-31", 400_000),
        (2, "2023-04-30", 400_000),
        (3, "2023-03-31", 0),
        (3, "2023-04-30", 0),
    ],
    "retiros": [(1, "2023-12-01"), (2, "2023-03-31"), (4, "2023-01-01")],
}


def day(month, day_of_month):
    return date(2023, month, day_of_month)


JAN = day(1, 31)
FEB = day(2, 28)
MAR = day(3, 31)
APR = day(4, 30)

EXPECTED = {
    "top_categories_counted_once": [
        (1, "cc", "Ropa", 2, day(4, 1), 1),
        (1, "cc", "Cine", 2, day(2, 2), 2),
        (2, "cc", "Ropa", 1, day(4, 2), 1),
    ],
    "top_categories_by_spend": [
        (1, "Ropa", 70, 1, 0.7, 1),
        (1, "Cine", 30, 3, 0.3, 2),
        (2, "Ropa", 40, 1, 1.0, 1),
    ],
    "top_categories_by_city": [
        ("Valle", "Cali", "Ropa", 3, 2, day(4, 2), 1),
        ("Valle", "Cali", "Cine", 3, 1, day(2, 2), 2),
        ("Nariño", "Pasto", "Ropa", 3, 2, day(4, 2), 1),
    ],
    "top_customers_per_category": [
        ("Cine", 1, 3, day(2, 2), 1),
        ("Ropa", 1, 2, day(4, 1), 1),
        ("Ropa", 2, 1, day(4, 2), 2),
    ],
    "top_categories_by_band": [
        ("N0", "Ropa", 1, 1),
        ("N1", "Cine", 3, 1),
        ("N1", "Ropa", 1, 2),
        ("N2", "Ropa", 1, 1),
    ],
    "favorite_categories_by_class": [
        ("joven", "debito", "Cine", 1, 0.5),
        ("joven", "debito", "Ropa", 1, 0.5),
        ("senior", "credito", None, 1, 1.0),
    ],
    "monthly_favorite_category": [
        (1, day(2, 1), "Cine", 3, None),
        (1, day(3, 1), "Ropa", 1, "Cine"),
        (1, day(4, 1), "Ropa", 1, "Ropa"),
        (2, day(4, 1), "Ropa", 1, None),
    ],
    "favorite_category_streak": [
        (1, 2, day(3, 1), day(4, 1), "Ropa"),
        (2, 1, day(4, 1), day(4, 1), "Ropa"),
    ],
    "purchase_day_streak": [
        (1, 2, day(2, 1), day(2, 2), 4, 30),
        (2, 1, day(4, 2), day(4, 2), 1, 0),
    ],
    "band_history": [
        (1, JAN, "N1", True, None, 1, 0),
        (1, FEB, "N2", True, "N1", 2, 1),
        (1, MAR, "N0", False, "N2", 3, 2),
        (1, APR, "N2", True, "N0", 4, 3),
        (2, FEB, "N1", True, None, 1, 0),
        (2, MAR, "N1", True, "N1", 2, 0),
    ],
    "balance_gaps": [(1, MAR, MAR, 1, False)],
    "current_streak": [(1, "N2", APR, 1, "N0"), (3, "N0", MAR, 2, None)],
    "longest_streak_per_band": [
        (1, 1, MAR, MAR, "N0", 1, 1),
        (1, 1, JAN, JAN, "N1", 1, 1),
        (1, 1, APR, APR, "N2", 2, 2),
        (2, 2, FEB, MAR, "N1", 1, 2),
        (3, 2, MAR, APR, "N0", 1, 2),
    ],
    "band_mix_by_period": [
        (JAN, "N1", 1, 0, 400_000, 1.0),
        (FEB, "N1", 1, 0, 400_000, 0.5),
        (FEB, "N2", 1, 0, 2_000_000, 0.5),
        (MAR, "N0", 2, 1, 0, 2 / 3),
        (MAR, "N1", 1, 0, 400_000, 1 / 3),
        (APR, "N0", 1, 0, 0, 0.5),
        (APR, "N2", 1, 0, 2_000_000, 0.5),
    ],
    "band_transitions": [
        (FEB, "N1", "N2", 1, 1.0),
        (MAR, "N1", "N1", 1, 1.0),
        (MAR, "N2", "N0", 1, 1.0),
        (APR, "N0", "N0", 1, 0.5),
        (APR, "N0", "N2", 1, 0.5),
    ],
    # Half of N0 moves to N2 and all of N2 moves back, so N0's share oscillates towards 2/3.
    "band_mix_projection": [
        (step, band, share)
        for step in range(13)
        for band, share in {
            "N0": 2 / 3 - (-0.5) ** step / 6,
            "N2": 1 / 3 + (-0.5) ** step / 6,
            **dict.fromkeys(["N1", "N3", "N4"], 0.0),
        }.items()
    ],
    "exit_rate_by_streak": [
        ("N0", 1, 2, 0, 0.0),
        ("N1", 1, 2, 0, 0.0),
        ("N1", 2, 1, 1, 1.0),
        ("N2", 1, 1, 0, 0.0),
    ],
    "customer_lifetimes": [
        (1, JAN, day(12, 1), "included", 4),
        (2, FEB, MAR, "included", 2),
        (3, MAR, None, "no_exit", 2),
        (4, None, day(1, 1), "no_balances", 0),
    ],
    "cohort_retention": [
        *((JAN, cutoff, 1, 1, 1.0) for cutoff in (JAN, FEB, MAR, APR)),
        *((FEB, cutoff, 1, 1, 1.0) for cutoff in (FEB, MAR)),
        (FEB, APR, 1, 0, 0.0),
        *((MAR, cutoff, 1, 1, 1.0) for cutoff in (MAR, APR)),
    ],
    "customer_summary": [
        (1, 5, "Cine", 3, 1, APR, APR, "N2"),
        (2, 1, "Ropa", 1, 2, FEB, MAR, "N1"),
        (3, 0, None, 0, 2, MAR, APR, "N0"),
    ],
    "activity_after_exit": [(2, MAR, 1, 40, 1, APR)],
    "names_per_id": [(1, 1, 1), (2, 1, 1), (3, 2, 2)],
    "repeated_transaction_ids": [(102, 2, 1, 1)],
    "audit_balances_and_exits": [
        ("rachas", 8, 0, 0, 8, 0, 0, JAN, APR),
        ("retiros", 3, 0, 0, 3, 0, 0, day(1, 1), day(12, 1)),
    ],
}


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, by_hand, job):
    assert_rows(get_builtin_jobs()[job](spark, by_hand), EXPECTED[job])
