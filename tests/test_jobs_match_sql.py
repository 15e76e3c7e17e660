"""Test that every job with a reference SQL query matches that query's columns, types and rows."""

import pytest

from tarjetero.cli import get_builtin_jobs
from tarjetero.plans import (
    backfills_sql,
    balances_sql,
    categories_sql,
    customers_sql,
    deliveries_sql,
    estimates_sql,
    loads_sql,
    quality_sql,
    tables_sql,
)
from tests.support import assert_matches_sql

JOBS = get_builtin_jobs()

JOB_SQL_MODULES = (
    balances_sql,
    categories_sql,
    customers_sql,
    deliveries_sql,
    estimates_sql,
    loads_sql,
    quality_sql,
    tables_sql,
)

SQL_BY_JOB = {
    **{
        job: getattr(module, job.upper())
        for module in JOB_SQL_MODULES
        for job in JOBS
        if hasattr(module, job.upper())
    },
    "merge_category_counts": backfills_sql.PURCHASE_COUNTS_BY_CODE,
    "monthly_close_streaks": backfills_sql.LONGEST_AND_LAST_STREAKS,
    "stream_load_transactions": backfills_sql.DISTINCT_TRANSACTIONS,
    "stream_upsert_balances": backfills_sql.BANDED_BALANCES,
    "stream_transaction_audit": backfills_sql.MONTHLY_TRANSACTION_AUDIT,
    "stream_top_categories": categories_sql.TOP_CATEGORIES,
    "stream_longest_streak": balances_sql.LONGEST_STREAK,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, folder, job):
    assert_matches_sql(JOBS[job](spark, folder), SQL_BY_JOB[job], folder)
