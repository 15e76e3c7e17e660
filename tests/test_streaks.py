"""Tests for balance streaks against hand-computed results and a reference implementation."""

from datetime import date
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarjetero import Bands, streak_report
from tarjetero.operators.history import build_balance_history
from tarjetero.operators.streaks import get_band_runs, find_longest_streaks
from tarjetero.session import create_small_df
from tests.support import assert_rows, make_table_df

JAN = date(2023, 1, 31)
FEB = date(2023, 2, 28)
MAR = date(2023, 3, 31)
MAY, JUN = date(2023, 5, 31), date(2023, 6, 30)

# No customer has a balance in April, so March and May are consecutive cutoffs.
BALANCES = {
    1: {JAN: 300_000, FEB: 999_999, MAR: 1_000_000, MAY: 2_999_999, JUN: 5_000_000},
    2: {FEB: 3_000_000, JUN: 299_999},
    3: {JAN: 4_999_999, FEB: 3_000_000, MAR: 3_500_000},
    4: {MAY: 5_000_000, JUN: 7_000_000},
    5: {MAR: 500_000},
    6: {JAN: -10, FEB: None},
}
EXITS = {
    1: "2023-12-31",
    2: "2023-06-30",
    3: "2023-03-15",
    5: "2023-01-01",
    6: "2023-05-31",
}
EXPECTED_STREAKS = [
    (1, 2, MAR, MAY, "N2"),
    (2, 3, MAR, JUN, "N0"),
    (3, 2, JAN, FEB, "N3"),
    (6, 4, JAN, MAY, "N0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (key, str(day), balance)
        for key, history in BALANCES.items()
        for day, balance in history.items()
    ]
    balances_df = make_table_df(spark, "rachas", rows)
    exits_df = make_table_df(spark, "retiros", [*EXITS.items(), (7, "2023-05-31")])
    balances_df.createOrReplaceTempView("rachas")
    exits_df.createOrReplaceTempView("retiros")
    return balances_df, exits_df


def test_returns_latest_longest_streak_for_exited_customers(spark, tables):
    assert_rows(streak_report(spark), EXPECTED_STREAKS)


def test_keep_active_includes_active_customers(spark, tables):
    assert_rows(
        streak_report(spark, keep_active=True),
        [*EXPECTED_STREAKS, (4, 2, MAY, JUN, "N4")],
    )


def test_as_of_date_truncates_all_histories(spark, tables):
    expected = [
        (1, 2, JAN, FEB, "N1"),
        (2, 1, FEB, FEB, "N3"),
        EXPECTED_STREAKS[2],
        (6, 2, JAN, FEB, "N0"),
    ]
    assert_rows(streak_report(spark, as_of="2023-03-05"), expected)
    assert_rows(streak_report(spark, as_of=FEB), expected)
    assert_rows(streak_report(spark, as_of="2020-01-01"), [])


def test_ignores_duplicates_and_invalid_rows(spark, tables):
    balances_df, exits_df = tables
    invalid_df = make_table_df(
        spark, "rachas", [(None, str(JAN), 1), (1, "0", 1), (1, str(MAY), None)]
    )
    extra_exits_df = make_table_df(spark, "retiros", [(1, "2023-02-01"), (4, "0")])
    history_df = build_balance_history(
        balances_df.union(balances_df).union(invalid_df).repartition(5),
        exits_df.union(exits_df).union(extra_exits_df),
    )
    assert_rows(find_longest_streaks(history_df), EXPECTED_STREAKS)


def test_supports_custom_bands_string_ids_date_columns_and_nan(spark):
    rows = [("a", JAN, 10.0), ("a", FEB, float("nan")), ("a", MAR, 9.5)]
    balances_df = create_small_df(
        spark, rows, "identificacion STRING, corte_mes DATE, saldo DOUBLE"
    )
    exits_df = create_small_df(
        spark, [("a", JUN)], "identificacion STRING, fecha_retiro DATE"
    )
    history_df = build_balance_history(
        balances_df, exits_df, bands=Bands((10,), ("low", "high"))
    )
    assert_rows(find_longest_streaks(history_df), [("a", 2, FEB, MAR, "low")])


CUSTOMER_ID_STRATEGY = st.integers(1, 4)
DATE_STRATEGY = st.dates(date(2023, 1, 1), date(2023, 1, 12))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(CUSTOMER_ID_STRATEGY, DATE_STRATEGY, st.integers(0, 2)),
        min_size=5,
        max_size=40,
    ),
    st.dictionaries(CUSTOMER_ID_STRATEGY, DATE_STRATEGY),
)
def test_band_runs_match_reference_implementation(spark, balances, exits):
    calendar = sorted({day for _, day, _ in balances})
    expected = []
    for key in {key for key, _, _ in balances}:
        levels = {
            day: level
            for customer_id, day, level in sorted(balances)
            if customer_id == key
        }
        active_days = [
            day for day in calendar if min(levels) <= day <= exits.get(key, date.max)
        ]
        runs = groupby(
            ((levels.get(day, 0), day) for day in active_days), lambda entry: entry[0]
        )
        for run_index, (level, entries) in enumerate(runs):
            days = [day for _, day in entries]
            expected.append(
                (key, run_index, "abc"[level], days[0], days[-1], len(days))
            )
    history_df = build_balance_history(
        create_small_df(
            spark, balances, "identificacion INT, corte_mes DATE, saldo INT"
        ),
        create_small_df(
            spark, list(exits.items()), "identificacion INT, fecha_retiro DATE"
        ),
        keep_active=True,
        bands=Bands((1, 2), tuple("abc")),
    )
    assert_rows(get_band_runs(history_df), expected)
