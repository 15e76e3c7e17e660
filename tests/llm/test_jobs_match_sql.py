"""Test that corpus jobs with a SQL equivalent return the same columns and rows as that SQL."""

import duckdb
import pytest

from tarjetero.llm import plans, plans_sql
from tests.support import assert_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (plans.line_dedup, plans_sql.LINE_DEDUP),
        (plans.substring_dedup, plans_sql.SUBSTRING_DEDUP),
    ],
    ids=["lines", "substrings"],
)
def test_job_matches_reference_sql(spark, corpus, job, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(statement)
        actual_df = job(spark, corpus)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())
