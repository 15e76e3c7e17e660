"""Tests for reading workbooks. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile

import pytest

from tarjetero.plans import balances_sql, categories_sql, deliveries, loads
from tarjetero.schemas import SCHEMAS, SHEET_TABLES, get_column_names
from tests import brute_force
from tests.awkward_data import write_tables
from tests.support import assert_matches_sql, assert_rows, read_stored_rows


def parse_stored_workbooks(folder):
    files = read_stored_rows(folder, "libros_xlsx")
    return {
        workbook_id: brute_force.read_workbook(*fields)
        for workbook_id, *fields in files
    }


def test_cell_report(spark, folder):
    workbooks = parse_stored_workbooks(folder)
    expected = [
        (key, sheet_number, sheet, *position, text)
        for key, workbook in workbooks.items()
        for sheet_number, (sheet, cells) in enumerate((workbook or {}).items(), 1)
        for position, text in cells.items()
    ]
    assert_rows(deliveries.read_workbook_cells(spark, folder), expected)
    rejected_df = spark.table("tarjetero.workbook_cells_rejected").select("file_id")
    assert_rows(
        rejected_df, [(key,) for key, workbook in workbooks.items() if workbook is None]
    )


def test_validation_report(spark, folder):
    workbooks = parse_stored_workbooks(folder)
    report_df = deliveries.validate_workbooks(spark, folder)
    expected = [
        (
            key,
            sheet,
            "ok",
            sum(row == 1 for row, _ in cells),
            len(brute_force.get_sheet_records(cells)),
        )
        for key, workbook in workbooks.items()
        for sheet, cells in (workbook or {}).items()
    ]
    assert_rows(report_df.filter("status = 'ok'"), expected)
    unreadable = [
        (key, None) for key, workbook in workbooks.items() if workbook is None
    ]
    assert_rows(
        report_df.filter("status <> 'ok'").select("libro_id", "record_count"),
        unreadable,
    )


def test_loads_first_sheet_of_each_workbook(spark, folder):
    first_sheets = (
        next(iter(workbook.values()))
        for workbook in parse_stored_workbooks(folder).values()
        if workbook
    )
    records = [
        record
        for cells in first_sheets
        for record in brute_force.get_sheet_records(cells)
    ]
    expected = brute_force.expected_text_rows(
        records, get_column_names("transacciones")
    )
    assert_rows(loads.load_workbook_table(spark, folder), expected)


@pytest.mark.parametrize(
    "job, statement",
    [
        (loads.workbooks_to_top_categories, categories_sql.TOP_CATEGORIES),
        (loads.workbooks_to_longest_streak, balances_sql.LONGEST_STREAK),
    ],
    ids=["top categories", "longest streak"],
)
def test_reports_from_workbooks_equal_reports_from_tables(
    spark, folder, tmp_path, job, statement
):
    parsers = {
        "BIGINT": brute_force.integer,
        "DECIMAL(20,5)": brute_force.amount,
        "STRING": brute_force.without_pipes,
    }
    workbooks = [
        workbook for workbook in parse_stored_workbooks(folder).values() if workbook
    ]
    tables = {"categorias_consumo": read_stored_rows(folder, "categorias_consumo")}
    for sheet, table in SHEET_TABLES.items():
        fields = [field.split() for field in SCHEMAS[table].split(", ")]
        tables[table] = [
            tuple(
                parsers[data_type](record.get(column)) for column, data_type in fields
            )
            for workbook in workbooks
            for record in brute_force.get_sheet_records(workbook.get(sheet, {}))
        ]
    assert_matches_sql(job(spark, folder), statement, write_tables(tmp_path, tables))
