"""Approximate aggregations using fixed-size sketches, for metrics too costly to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tarjetero.folders import stage
from tarjetero.operators.combine import lookup_join
from tarjetero.operators.history import filter_valid_balances, deduplicate_balances
from tarjetero.operators.periods import drop_null_dates
from tarjetero.operators.spending import CATEGORY_COLUMN
from tarjetero.schemas import CUSTOMER_ID


def estimate_balance_quantiles(
    balances: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of the customers' maximum balances at each cut-off.

    The relative rank error is at most ``1 / accuracy``. The sketches store doubles, so each
    estimate is joined back to the input to recover the exact balance it represents.
    """
    amounts = deduplicate_balances(
        filter_valid_balances(balances).filter("saldo IS NOT NULL")
    )
    amounts = amounts.withColumn("estimate", expr("double(saldo)"))
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        amounts.groupBy("corte_mes")
        .agg(
            lit(list(percentiles)).cast("array<bigint>").alias("pct"),
            expr("count(*) AS customers"),
            percentile_approx("estimate", probabilities, accuracy).alias("estimate"),
        )
        .selectExpr("corte_mes", "customers", "inline(arrays_zip(pct, estimate))")
    )
    join_key = struct("corte_mes", "estimate").alias("key")
    return (
        lookup_join(
            amounts.select(join_key, "saldo"),
            stage(estimates.select(join_key, "*")),
            "key",
        )
        .groupBy("corte_mes", "pct", "customers")
        .agg(expr("min(saldo) AS saldo"))
    )


def sketch_monthly_reach(purchases_df: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the purchase count and a HyperLogLog sketch of buyers per category and month.

    A sketch has at most ``2 ** precision`` registers; precision 14 gives a standard error of 0.8%.
    """
    return (
        drop_null_dates(purchases_df, "day")
        .groupBy(CATEGORY_COLUMN, trunc("day", "month").alias("month_start"))
        .agg(
            expr("count(*) AS cantidad_compras"),
            hll_sketch_agg(CUSTOMER_ID, precision).alias("buyers"),
        )
    )


def roll_up_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``sketch_monthly_reach`` output by month, year and all time (``all``).

    Returns the purchase count and estimated distinct buyers per category and period.
    """
    period_expr = (
        "explode(array(left(month_start, 7), left(month_start, 4), 'all')) AS period"
    )
    return (
        monthly_sketches.selectExpr("*", period_expr)
        .groupBy(CATEGORY_COLUMN, "period")
        .agg(
            expr("sum(cantidad_compras) AS cantidad_compras"),
            expr("hll_sketch_estimate(hll_union_agg(buyers)) AS customers"),
        )
    )
