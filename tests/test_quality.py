"""Test audits and data cleaning against hand-computed results, using synthetic dirty data."""

import itertools
import random
import re
from datetime import date
from decimal import Decimal

from tarjetero.folders import stage
from tarjetero.operators import profiling
from tarjetero.plans import quality
from tarjetero.session import SHUFFLE_PARTITIONS, settings, create_small_df
from tests.awkward_data import write_tables
from tests.support import assert_rows


def cells(spark, value_counts):
    rows = [
        ("column", value) for value, count in value_counts.items() for _ in range(count)
    ]
    return create_small_df(spark, rows, "column_name STRING, value STRING")


def test_audit_supports_arbitrary_schemas_and_column_names(spark):
    rows = [(9, "a"), (9, "A"), (10, "A"), (None, None)]
    report_df = profiling.audit(
        create_small_df(spark, rows, "`n.º` INT, `it's` STRING"),
        lowered=["it's"],
        ranges=["n.º"],
        distinct=["n.º"],
        dependencies=[(["n.º"], "it's")],
    )
    assert_rows(
        report_df,
        [
            ("rows", None, None, 4),
            ("filled", "n.º", None, 3),
            ("filled", "it's", None, 3),
            ("lowered", "it's", "a", 3),
            ("lowered", "it's", None, 1),
            ("min", "n.º", "9", None),
            ("max", "n.º", "10", None),
            ("distinct", "n.º", None, 2),
            ("max_names", "n.º", None, 2),
        ],
    )


def test_profile_min_and_max_use_native_type_ordering(spark):
    rows = [(9, "9", date(2023, 1, 2), 0.5), (10, "10", None, 0.5)]
    df = create_small_df(spark, rows, "n INT, text STRING, day DATE, share DOUBLE")
    assert_rows(
        profiling.profile_tables({"t": df}),
        [
            ("t", "n", 2, 2, 2, "9", "10"),
            ("t", "text", 2, 2, 2, "10", "9"),
            ("t", "day", 2, 1, 1, "2023-01-02", "2023-01-02"),
            ("t", "share", 2, 2, 1, "0.5", "0.5"),
        ],
    )


def test_profile_scales_shuffle_partitions_with_cell_count(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.collect()
        df.explain()
        return stage(df)

    monkeypatch.setattr(profiling, "stage", explain_and_stage)
    monkeypatch.setattr(profiling, "TASK_ROWS", 100, raising=False)
    input_df = spark.range(10_000).selectExpr("id", "id % 2 AS odd")
    with settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        report_df = profiling.profile_tables({"t": input_df})
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "2"
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning\(number#\d+, slot_0#\d+L, 200\)", plan)
    assert "coalesced" not in plan
    assert_rows(
        report_df.select("column_name", "distinct_values"), [("id", 10_000), ("odd", 2)]
    )


def test_spelling_suggestions_match_brute_force(spark):
    def is_within_one_edit(a, b):
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    rng = random.Random(2)
    words = [
        "".join(word)
        for n in range(5)
        for word in itertools.product("aAñ😀 ", repeat=n)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 5, 10, 11]) for word in ["", *rng.sample(words, 150)]
    }
    expected = []
    for word, count in counts.items():
        candidates = [
            (-n, text)
            for text, n in counts.items()
            if is_within_one_edit(word.lower(), text.lower())
        ]
        negated_count, best_match = min(candidates)
        if -negated_count >= 5 * count:
            expected.append(("column", word, count, best_match, -negated_count))
    assert_rows(profiling.suggest_spellings(cells(spark, counts)), expected)


def test_date_suggestions_prefer_day_first_and_report_ambiguity(spark):
    unparseable = ["0", None, "2023-02-30", "2/30/2023", "1/1/0000"]
    values = [
        "7/3/2024",
        "31/1/2023",
        "2/2/2022",
        "2023/01/05",
        "2023-1-5",
        "2023-01-05",
        *unparseable,
    ]
    report_df = profiling.suggest_dates(cells(spark, dict.fromkeys(values, 1)))
    assert_rows(
        report_df.select("value", "suggestion", "alternative"),
        [
            ("7/3/2024", date(2024, 3, 7), date(2024, 7, 3)),
            ("31/1/2023", date(2023, 1, 31), None),
            ("2/2/2022", date(2022, 2, 2), None),
            ("2023/01/05", date(2023, 1, 5), None),
            ("2023-1-5", date(2023, 1, 5), None),
        ],
    )


def test_date_suggestions_handle_whitespace_timestamps_and_month_first(spark):
    expected = [
        ("12/25/2023", date(2023, 12, 25), None),
        (" 2023-01-05 ", date(2023, 1, 5), None),
        ("2023-01-05T10:00:00", date(2023, 1, 5), None),
        ("7/3/2024 10:00:00", date(2024, 3, 7), date(2024, 7, 3)),
    ]
    report_df = profiling.suggest_dates(
        cells(spark, {text: 1 for text, *_ in expected})
    )
    assert_rows(report_df.select("value", "suggestion", "alternative"), expected)


def test_detects_typo_at_end_of_long_string(spark):
    correct = "".join(random.Random(1).choices("abcñ", k=100_000))
    counts = {correct: 5, correct[:-2] + correct[-1]: 1, f"x{correct}x": 1}
    assert_rows(
        profiling.suggest_spellings(cells(spark, counts)),
        [("column", correct[:-2] + correct[-1], 1, correct, 5)],
    )


def test_writes_clean_and_quarantine_tables_idempotently(spark, tmp_path):
    valid_row = (1, 1, "2023-01-05 10:00:00", 7, "aprobada", Decimal(5))
    rows = [
        valid_row,
        valid_row,
        (1, 1, "0"),
        (2, 2, "2023-01-05", 7, "aprobada"),
        (2, 2, "2023-01-05", 7, None),
        (None, 3, "0"),
        (None, None, "0"),
    ]
    folder = write_tables(tmp_path, {"transacciones": rows})
    for _ in range(2):
        quality.clean_transactions(spark, folder)
    expected_row = (1, 1, date(2023, 1, 5), 7, "aprobada", 5, 2, "clean", valid_row[2])
    assert_rows(spark.table("tarjetero.clean_transactions"), [expected_row])
    assert_rows(
        spark.table("tarjetero.quarantined_transactions").select(
            "id_transaccion", "outcome"
        ),
        [
            (1, "bad_date"),
            (2, "conflict"),
            (2, "conflict"),
            (3, "no_customer"),
            (None, "no_id"),
        ],
    )
