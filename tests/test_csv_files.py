"""Test CSV file ingestion. The malformed files are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tarjetero.functions.text import normalize_name
from tarjetero.plans import backfills, deliveries, loads
from tarjetero.schemas import STATEMENT_COLUMNS
from tarjetero.sources.files import files_from_table
from tests import brute_force
from tests.support import assert_rows, read_stored_rows, make_table_df


def make_files_df(spark, contents):
    rows = [(file_id, "file.csv", content) for file_id, content in enumerate(contents)]
    return files_from_table(make_table_df(spark, "archivos_csv", rows), "archivo_id")


def group_records_by_file(records_df):
    statuses, records_by_file = {}, defaultdict(list)
    for row in records_df.collect():
        statuses[row.file_id] = row.status
        if row.cells is not None:
            records_by_file[row.file_id].append(
                dict(itertools.zip_longest(row.headers, row.cells))
            )
    return {
        file_id: (status, sorted(records_by_file[file_id], key=repr))
        for file_id, status in statuses.items()
    }


def parse_stored_csv_files(folder):
    return {
        file_id: brute_force.read_csv(*file)
        for file_id, *file in read_stored_rows(folder, "archivos_csv")
    }


def test_validation_report(spark, folder):
    expected = [
        (
            file_id,
            status,
            *((len(headers), len(rows)) if status == "ok" else (None, None)),
        )
        for file_id, (status, headers, rows) in parse_stored_csv_files(folder).items()
    ]
    assert_rows(deliveries.validate_csv_files(spark, folder), expected)


def test_records_include_source_file_id(spark, folder):
    expected = [
        (file_id, *map(row.get, STATEMENT_COLUMNS))
        for file_id, (_, _, rows) in parse_stored_csv_files(folder).items()
        for row in rows
    ]
    assert_rows(deliveries.read_csv_files(spark, folder), expected)


def test_header_report(spark, folder):
    file_counts, collisions = Counter(), Counter()
    for _, headers, _ in parse_stored_csv_files(folder).values():
        name_counts = Counter(map(normalize_name, headers))
        file_counts.update(set(headers))
        collisions.update(
            {header for header in headers if name_counts[normalize_name(header)] > 1}
        )
    expected = [
        (header, normalize_name(header), file_counts[header], collisions[header])
        for header in file_counts
    ]
    assert_rows(deliveries.normalize_headers(spark, folder), expected)


def test_type_drift_report(spark, folder):
    file_counts = Counter()
    column_values = defaultdict(list)
    for _, _, rows in parse_stored_csv_files(folder).values():
        for column in rows[0] if rows else ():
            file_values = [row[column] for row in rows]
            file_counts[column, brute_force.infer_column_type(file_values)] += 1
            column_values[column] += file_values
    expected = [
        (*key, n, brute_force.infer_column_type(column_values[key[0]]))
        for key, n in file_counts.items()
    ]
    assert_rows(deliveries.file_type_drift(spark, folder), expected)


@pytest.mark.parametrize("job", [loads.load_csv_table, loads.files_to_remote_warehouse])
def test_loaded_table_matches_csv_records(spark, folder, job):
    records = [
        row for _, _, rows in parse_stored_csv_files(folder).values() for row in rows
    ]
    expected = brute_force.expected_text_rows(records, STATEMENT_COLUMNS)
    assert_rows(job(spark, folder), expected)


def test_streaming_load_deduplicates_files_by_content(spark, folder):
    valid_rows_by_content = {
        content: rows
        for _, file_name, content in read_stored_rows(folder, "archivos_csv")
        if (rows := brute_force.read_csv(file_name, content)[2])
    }
    expected = [
        tuple(
            brute_force.without_pipes(row.get(column)) for column in STATEMENT_COLUMNS
        )
        for rows in valid_rows_by_content.values()
        for row in rows
    ]
    assert_rows(backfills.stream_csv_folder(spark, folder), expected)
