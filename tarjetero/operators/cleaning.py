"""Data quality checks and corrections for the customer, transaction, balance and exit tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, isnull, lower, trunc, when

from tarjetero.folders import stage
from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import parse_date
from tarjetero.functions.text import recode
from tarjetero.operators.combine import union_all
from tarjetero.operators.history import build_balance_calendar, filter_valid_balances
from tarjetero.operators.hot_keys import salted_join
from tarjetero.schemas import CUSTOMER_ID
from tarjetero.session import create_small_df

# Known card status misspellings, in lower case, mapped to their canonical values.
CARD_STATUS_TYPOS = {"açtiva": "Activa", "inativa": "Inactiva"}


def correct_customers(
    customers: DataFrame, status_typos: Mapping[str, str] = CARD_STATUS_TYPOS
) -> DataFrame:
    """Lower-case the document types and fix known card status typos."""
    return customers.withColumns(
        {
            "tipo_documento": lower("tipo_documento"),
            "estado_tarjeta": recode("estado_tarjeta", status_typos),
        }
    )


def count_names(customers: DataFrame) -> DataFrame:
    """Count the distinct names and lower-cased document types per customer id."""
    return customers.groupBy(CUSTOMER_ID).agg(
        expr("count(DISTINCT nombre) AS cantidad"),
        expr("count(DISTINCT lower(tipo_documento)) AS document_types"),
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Count the rows, distinct versions and customers for each duplicated transaction id."""
    return (
        _deduplicate_with_counts(transactions.filter("id_transaccion IS NOT NULL"))
        .groupBy("id_transaccion")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS versions"),
            count_distinct(CUSTOMER_ID).alias("customers"),
        )
        .filter("row_count > 1")
    )


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, adding a ``copies`` count and a validation ``outcome``.

    The outcome is the first match among ``no_id``, ``no_customer``, ``bad_date``,
    ``conflict`` (another otherwise valid row has the same id) and ``clean``. The table is scanned
    once, and duplicates are aggregated before the shuffle.
    """
    validation_error = (
        when(isnull("id_transaccion"), "no_id")
        .when(isnull(CUSTOMER_ID), "no_customer")
        .when(parse_date("fecha_transaccion").isNull(), "bad_date")
    )
    deduplicated = stage(
        _deduplicate_with_counts(transactions).withColumn("defect", validation_error)
    )
    version_counts = (
        deduplicated.filter("defect IS NULL").groupBy("id_transaccion").count()
    )
    conflicts = version_counts.filter("count > 1").selectExpr(
        "id_transaccion", "'conflict' AS clash"
    )
    return salted_join(deduplicated, stage(conflicts), "id_transaccion", "left").select(
        *transactions.columns,
        "copies",
        expr("coalesce(defect, clash, 'clean') AS outcome"),
    )


def audit_streak_inputs(balances: DataFrame, exits: DataFrame) -> DataFrame:
    """Count the null ids, invalid dates, duplicate keys and conflicts in balances and exits.

    Balances are keyed by customer id and date, and exits by customer id.
    """
    balances = balances.withColumn("day", parse_date("corte_mes"))
    exits = exits.withColumn("day", parse_date("fecha_retiro"))
    return union_all(
        [
            _audit_keys("rachas", balances, [CUSTOMER_ID, "day"], "saldo"),
            _audit_keys("retiros", exits, [CUSTOMER_ID], "day"),
        ]
    )


def find_conflicting_balances(
    balances: DataFrame, bands: Bands = BALANCE_BANDS
) -> DataFrame:
    """Find conflicting balances per customer and cut-off, with the min, max and their bands."""
    return (
        filter_valid_balances(balances)
        .groupBy(CUSTOMER_ID, "corte_mes")
        .agg(expr("min(saldo) AS lowest"), expr("max(saldo) AS highest"))
        .filter("lowest < highest")
        .withColumn("lowest_band", bands.label(bands.level("lowest")))
        .withColumn("highest_band", bands.label(bands.level("highest")))
    )


def calendar_coverage(balances: DataFrame) -> DataFrame:
    """Count the cut-offs, rows and customers per month, including months with no data."""
    calendar = build_balance_calendar(balances)
    cutoff_counts = Counter(day.year * 12 + day.month - 1 for day in calendar.dates)
    month_range = range(
        min(cutoff_counts, default=0), max(cutoff_counts, default=-1) + 1
    )
    months = create_small_df(
        balances.sparkSession,
        [
            (date(month // 12, month % 12 + 1, 1), cutoff_counts[month])
            for month in month_range
        ],
        "month_start DATE, cutoffs BIGINT",
    )
    monthly_counts = (
        balances.withColumn("day", parse_date("corte_mes"))
        .groupBy(trunc("day", "month").alias("month_start"))
        .agg(
            expr("count(*) AS row_count"),
            count_distinct(CUSTOMER_ID).alias("customers"),
            expr("count_if(day <> last_day(day)) AS off_cycle_rows"),
        )
    )
    return months.join(monthly_counts, "month_start", "left").fillna(0)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(expr("count(*) AS copies"))


def _audit_keys(
    table_name: str, df: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    is_valid = expr(f"{CUSTOMER_ID} IS NOT NULL AND day IS NOT NULL AS usable")
    key_stats = df.groupBy(*key_cols, is_valid).agg(
        expr("count(*) AS row_count"),
        expr("count_if(day IS NULL) AS undated"),
        expr(f"min({value_col}) <> max({value_col}) AS conflicting"),
        expr("min(day) AS first_date"),
        expr("max(day) AS last_date"),
    )
    return key_stats.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(row_count), 0) AS row_count",
        f"coalesce(sum(row_count) FILTER (WHERE {CUSTOMER_ID} IS NULL), 0) AS null_ids",
        "coalesce(sum(undated), 0) AS bad_dates",
        "count_if(usable) AS key_count",
        "count_if(usable AND row_count > 1) AS repeated_keys",
        "count_if(usable AND conflicting) AS conflicting_keys",
        "min(first_date) FILTER (WHERE usable) AS first_date",
        "max(last_date) FILTER (WHERE usable) AS last_date",
    )
