"""Test column expressions on edge cases and boundary values."""

import itertools
import random
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tarjetero import BALANCE_BANDS, Bands
from tarjetero.functions import dates, numbers, text
from tarjetero.session import settings, create_small_df
from tests import brute_force


def evaluate(spark, column_fn, values, dtype="STRING"):
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_parse_strictly_in_any_time_zone(spark, zone):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03-10 02:30:00": date(2024, 3, 10),
        "0001-01-01": date.min,
        "9999-12-31 23:59:59": date.max,
        **dict.fromkeys(
            ["2023-02-29", "2023-1-05", "2023-01-05 ", "2023-01-05\n", "20230105"]
        ),
        **dict.fromkeys(
            ["2023-01-05 23:60:00", "2023-01-05 10:00", "٢٠٢٣-٠١-٠٥", "0", "", None]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(spark, lambda _: dates.parse_date("value"), expected) == expected
        )


def test_rejects_malformed_dates(spark):
    def parse_strict_iso_date(value):
        with suppress(ValueError):
            parsed = date.fromisoformat(value)
            return parsed if parsed.isoformat() == value else None

    # Generate one- and two-character substitutions at every position of a valid date.
    mutated_dates = {
        base[:i] + first + base[i + 1 : j] + second + base[j + 1 :]
        for base in ("2024-02-29", "0001-11-10")
        for i, j in itertools.combinations(range(10), 2)
        for first, second in itertools.product("019-+ T\t\n\0\x7f/:ñ", repeat=2)
    }
    actual = evaluate(spark, lambda _: dates.parse_date("value"), mutated_dates)
    assert actual == {value: parse_strict_iso_date(value) for value in mutated_dates}


def test_date_literal_rejects_non_iso_string(spark):
    with pytest.raises(ValueError):
        dates.date_literal("5/12/2022")


def test_band_lower_bound_is_inclusive(spark):
    expected = {None: "N0", Decimal(-1): "N0"}
    for level, edge in enumerate(BALANCE_BANDS.edges):
        expected |= {
            edge - Decimal("0.00001"): f"N{level}",
            Decimal(edge): f"N{level + 1}",
        }

    band = BALANCE_BANDS.label(BALANCE_BANDS.level("value"))
    assert evaluate(spark, lambda _: band, expected, "DECIMAL(20,5)") == expected


@pytest.mark.parametrize(
    "edges, labels", [((2, 1), "abc"), ((1,), "abc"), ((1,), "aa")]
)
def test_bands_reject_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels))


@pytest.fixture(scope="module")
def number_texts():
    rng = random.Random(1)
    tokens = [
        "0",
        "00",
        "5",
        "49999",
        "999999999999999",
        ".",
        ".",
        "e",
        "E-",
        "+",
        "-",
        " ",
        "d",
    ]
    generated = {
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)
    }
    edge_cases = {
        str(2**63),
        str(2**63 - 1),
        str(-(2**63)),
        "1e-999999999",
        "0e99",
        "NaN",
        "\t1",
        "",
    }
    # The reference implementation uses Python's Decimal, which limits exponents to 18 digits.
    return [
        value
        for value in generated | edge_cases
        if len(value.lower().partition("e")[2]) < 18
    ]


def test_numeric_parsing_matches_python_reference(spark, number_texts):
    integers = evaluate(spark, numbers.to_integer, number_texts)
    amounts = evaluate(spark, numbers.to_decimal, number_texts)
    assert integers == {value: brute_force.integer(value) for value in number_texts}
    assert amounts == {value: brute_force.amount(value) for value in number_texts}


def test_detects_rounding_at_any_decimal_place(spark, number_texts):
    values = [*number_texts, "1." + "0" * 60 + "1"]
    valid_values = [value for value in values if brute_force.amount(value) is not None]
    expected = {
        value: brute_force.amount(value) != Decimal(value) for value in valid_values
    }
    assert evaluate(spark, numbers.needs_rounding, valid_values) == expected


def test_header_normalization_matches_in_spark_and_python(spark):
    expected = {
        " AÑO\t": "anio",
        "% Interés": "procentaje_interes",
        "\u00a0Antigüedad  Días\u3000\x1f": "antigüedad__dias",
        "a.b-ÓÚÁ\n": "a.b-oua",
    }
    expected |= {name: name for name in expected.values()}
    assert evaluate(spark, text.normalize_header, expected) == expected
    assert {header: text.normalize_name(header) for header in expected} == expected


def test_recode_uses_case_insensitive_exact_match(spark):
    expected = {
        "AÇTIVA": "Activa",
        "açtiva ": "açtiva ",
        "activa": "activa",
        None: None,
    }
    assert (
        evaluate(spark, lambda v: text.recode(v, {"Açtiva": "Activa"}), expected)
        == expected
    )
