"""Gaps-and-islands operators that find runs of consecutive positions with the same state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead


def find_consecutive_runs(df: DataFrame, key: str) -> DataFrame:
    """Collapse each key's integer ``position`` values into consecutive runs, ignoring duplicates.

    Positions are days or months, so the set collected per key is bounded by the time range rather
    than the row count. Returns ``key``, ``start``, ``stop`` and ``pause`` (the gap before the run,
    null for the first run).
    """
    positions = df.groupBy(key).agg(expr("sort_array(collect_set(position)) AS series"))
    boundaries = positions.selectExpr(
        key,
        "filter(series, (position, i) -> NOT position - 1 <=> get(series, i - 1)) AS starts",
        "filter(series, (position, i) -> NOT position + 1 <=> get(series, i + 1)) AS stops",
    )
    return boundaries.selectExpr(
        key, "stops", "posexplode(starts) AS (i, start)"
    ).selectExpr(
        key, "start", "stops[i] AS stop", "start - get(stops, i - 1) - 1 AS pause"
    )


def find_state_runs(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows into runs. A state change or a gap in positions ends a run.

    ``df`` must have ``key``, an integer ``position`` and a ``state``, with one row per key and
    position. Positions are days or months, so the row count per key is bounded by the time range.

    Returns ``key``, ``state``, and the ``start`` and ``stop`` positions.
    """
    window = Window.partitionBy(key).orderBy("position")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "state_before": lag("state").over(window),
            "position_before": lag("position").over(window),
            "last_position": F.max("position").over(unbounded_window),
        }
    ).filter("NOT (state <=> state_before AND position - 1 <=> position_before)")
    return run_starts.select(
        key,
        "state",
        expr("position AS start"),
        coalesce(lead("position_before").over(window), "last_position").alias("stop"),
    )


def get_longest_runs(
    runs: DataFrame, keys: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the longest run per group, breaking ties by the latest start.

    Returns ``keys``, the run's ``length``, ``start``, ``stop`` and ``state`` (if present), and any
    named aggregates in ``aggs``, computed over all runs in the group.
    """
    run_cols = ", ".join(
        name for name in ("start", "stop", "state") if name in runs.columns
    )
    longest_run = expr(
        f"max(struct(bigint(stop - start + 1) AS length, {run_cols})) AS best"
    )
    grouped = runs.groupBy(*keys).agg(
        longest_run, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped.select(*keys, "best.*", *aggs)
