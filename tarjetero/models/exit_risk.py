"""Exit (churn) risk for active customers, estimated by logistic regression.

Features are computed at *snapshots*: the cut-off date and earlier dates spaced one horizon apart.
A snapshot's features use only rows dated on or before it, and its label is an exit within the
next horizon. The model trains on the earlier snapshots, whose labels were all known by the
cut-off, and scores the latest. Rows that are undated or dated after the cut-off never affect a score.
"""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit

from tarjetero.folders import stage
from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import as_date, date_literal, parse_date
from tarjetero.operators.history import filter_valid_balances, deduplicate_balances
from tarjetero.operators.periods import filter_by_date_range
from tarjetero.operators.spending import purchases
from tarjetero.schemas import CUSTOMER_ID

# L2 penalty strength, in rows. It stabilizes small portfolios and is negligible for large ones.
_PENALTY_ROWS = 10


def score_exit_risk(
    balances: DataFrame,
    exits: DataFrame,
    transactions: DataFrame,
    cutoff: date | str,
    *,
    horizon_months: int = 6,
    training_snapshots: int = 4,
    bands: Bands = BALANCE_BANDS,
) -> DataFrame:
    """Return the ``risk`` of exit within the horizon for each customer active at ``cutoff``.

    ``exited`` holds the actual outcome, so a past cut-off can be used for backtesting.

    ``training_snapshots`` bounds the training set. The model trains on customers active on that
    many earlier dates, one horizon apart, so each customer contributes at most that many rows.
    """
    snapshot_dates = [
        _add_months(as_date(cutoff), -lag * horizon_months)
        for lag in range(training_snapshots, -2, -1)
    ]
    examples_df = stage(
        _build_customer_features(balances, exits, transactions, snapshot_dates, bands)
    )
    training_df = examples_df.where(f"snapshot < {training_snapshots}")
    scoring_df = examples_df.where(f"snapshot = {training_snapshots}")

    num_rows, num_exits = training_df.selectExpr("count(*)", "count_if(exited)").first()
    if num_exits in (0, num_rows):
        # A classifier needs both classes, so fall back to the Laplace-smoothed exit rate.
        return scoring_df.select(
            CUSTOMER_ID, "exited", lit((num_exits + 1) / (num_rows + 2)).alias("risk")
        )
    estimator = LogisticRegression(
        regParam=_PENALTY_ROWS / num_rows, standardization=False, maxIter=50
    )
    feature_vector = array_to_vector(col("features")).alias("features")
    model = estimator.fit(
        training_df.select(feature_vector, expr("double(exited) AS label"))
    )
    terms = (
        f"features[{i}] * {weight}D" for i, weight in enumerate(model.coefficients)
    )
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    risk_expr = f"round(1 / (1 + exp(-({log_odds}))), 6) AS risk"
    return scoring_df.selectExpr(CUSTOMER_ID, "exited", risk_expr)


def _build_customer_features(
    balances: DataFrame,
    exits: DataFrame,
    transactions: DataFrame,
    dates: list[date],
    bands: Bands,
) -> DataFrame:
    """Return ``features`` and the ``exited`` label for each active customer at each snapshot.

    ``dates`` must be ascending. All but the last are snapshots, whose horizons end at the next date.
    """
    cutoff, horizon = dates[-2], dates[1] - dates[0]
    date_array = array(*map(date_literal, dates))

    def first_snapshot_index(date_column: str) -> Column:
        indicators = (
            f"int({date_column} > DATE '{snapshot_date}')"
            for snapshot_date in dates[:-1]
        )
        return expr(" + ".join(indicators))

    balance_features_df = (
        deduplicate_balances(filter_valid_balances(balances, end=cutoff))
        .withColumns(
            {"level": bands.level("saldo"), "saldo": expr("greatest(double(saldo), 0)")}
        )
        .withColumn("first_snapshot", first_snapshot_index("corte_mes"))
        .withColumn(
            "snapshot", expr(f"explode(sequence(first_snapshot, {len(dates) - 2}))")
        )
        .groupBy(CUSTOMER_ID, "snapshot")
        .agg(
            expr("max_by(level, corte_mes) AS level"),
            expr("max_by(saldo, corte_mes) AS saldo"),
            expr("max(saldo) FILTER (WHERE first_snapshot = snapshot) AS recent_peak"),
            expr("avg(level) AS usual_level"),
            expr("count(*) AS months"),
            expr("max(corte_mes) AS last_balance"),
        )
    )
    purchase_counts_df = (
        purchases(
            filter_by_date_range(
                transactions, "fecha_transaccion", dates[0] - horizon, cutoff
            )
        )
        .groupBy(CUSTOMER_ID, first_snapshot_index("day").alias("snapshot"))
        .agg(expr("count(*) AS purchases"))
    )
    first_exits_df = exits.groupBy(CUSTOMER_ID).agg(
        F.min(parse_date("fecha_retiro")).alias("exit")
    )

    # The band and the drop from the recent peak are unscaled. Weaker features are scaled down,
    # so regularization suppresses them unless the data supports them.
    features_expr = """array(
        level,
        int(level = 0),
        coalesce(1 - try_divide(saldo, recent_peak), 0),
        ln(1 + saldo) / 10,
        usual_level / 4,
        ln(months) / 5,
        ln(1 + datediff(today, last_balance)) / 10,
        ln(1 + coalesce(purchases, 0)) / 5
    )"""
    return (
        balance_features_df.join(purchase_counts_df, [CUSTOMER_ID, "snapshot"], "left")
        .join(first_exits_df, CUSTOMER_ID, "left")
        .withColumns(
            {
                "today": get(date_array, "snapshot"),
                "horizon": get(date_array, expr("snapshot + 1")),
            }
        )
        .where("exit IS NULL OR exit > today")
        .selectExpr(
            CUSTOMER_ID,
            "snapshot",
            "coalesce(exit <= horizon, false) AS exited",
            f"{features_expr} AS features",
        )
    )


def _add_months(day: date, months: int) -> date:
    """Shift a date by whole months, keeping month-end dates at month end."""
    start = pd.Timestamp(day)
    shifted = start + pd.DateOffset(months=months)
    return (shifted + pd.offsets.MonthEnd(0) if start.is_month_end else shifted).date()
