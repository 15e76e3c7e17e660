"""Incremental updates to stored results, per transaction batch or monthly close."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import as_date, date_literal
from tarjetero.operators.history import (
    BalanceHistory,
    filter_valid_balances,
    get_latest_exits,
)
from tarjetero.operators.spending import purchases
from tarjetero.operators.streaks import find_longest_streaks
from tarjetero.schemas import CUSTOMER_ID
from tarjetero.sinks.store import TableStore

CODE_COUNTS = "code_counts"
STREAK_STATE = "streak_state"

_CLOSE = "close"
_CLOSED = "closed"


def merge_batch(store: TableStore, batch_id: str, transactions: DataFrame) -> None:
    """Add a batch's purchases to the stored counts per customer and category code.

    The batch is read once and stored as partial counts, which ``read_code_counts`` aggregates.
    The merge is idempotent: a ``batch_id`` that has already been applied is skipped.
    """
    source = f"delivery {batch_id}"
    if store.has_applied(source):
        return
    purchases_df = purchases(transactions).selectExpr(
        CUSTOMER_ID,
        "codigo_categoria",
        "1L AS cantidad_compras",
        "day AS maxima_fecha_transaccion",
    )
    with store.update(source):
        store.accumulate(
            CODE_COUNTS, _aggregate_counts(purchases_df), _aggregate_counts
        )


def read_code_counts(store: TableStore) -> DataFrame:
    """Read the purchase count and latest purchase date per customer and category code."""
    return _aggregate_counts(store.read(CODE_COUNTS))


def initialize_streaks(store: TableStore, history: BalanceHistory) -> None:
    """Store each customer's longest and latest run as the initial state for ``close_month``.

    The history must include active customers. Does nothing if the store already has streak state.
    """
    if STREAK_STATE in store:
        return
    with store.update(_CLOSE):
        store.notes[_CLOSED] = [cutoff.isoformat() for cutoff in history.calendar.dates]
        store.replace(STREAK_STATE, build_streak_states(history))


def close_month(
    store: TableStore,
    cutoff: date | str,
    balances: DataFrame,
    exits: DataFrame,
    bands: Bands = BALANCE_BANDS,
) -> None:
    """Advance the stored streak state to the next cut-off, using only that date's balances.

    New customers are inserted, active customers are updated (defaulting to the lowest band if they
    have no balance), and exited customers are unchanged. An already closed date is skipped. An
    out-of-order date raises ``ValueError``, because later closes would have to be recomputed.
    """
    cutoff = as_date(cutoff)
    closed_dates = store.notes.get(_CLOSED, [])
    if cutoff.isoformat() in closed_dates:
        return
    if closed_dates and cutoff.isoformat() < closed_dates[-1]:
        raise ValueError(
            f"{cutoff} was never closed, but {closed_dates[-1]} was; start the streaks anew"
        )
    new_balances = filter_valid_balances(balances, cutoff, cutoff).withColumn(
        "level", bands.level("saldo")
    )
    updated_states = advance_streaks(
        store.read(STREAK_STATE), new_balances, exits, [cutoff], bands
    )
    with store.update(_CLOSE):
        store.notes[_CLOSED] = [*closed_dates, cutoff.isoformat()]
        store.replace(STREAK_STATE, updated_states)


def build_streak_states(history: BalanceHistory) -> DataFrame:
    """Give each customer's longest streak and their last run, which is all that advancing needs."""
    streaks = find_longest_streaks(
        history, last=expr("max(struct(start, stop, state))")
    )
    return streaks.withColumns(
        {
            "last_band": history.bands.label(col("last.state")),
            "last_length": expr("bigint(last.stop - last.start + 1)"),
            "last_start": history.calendar.date_at(col("last.start")),
        }
    ).drop("last")


def advance_streaks(
    states: DataFrame,
    new_balances: DataFrame,
    exits: DataFrame,
    cutoffs: Sequence[date],
    bands: Bands = BALANCE_BANDS,
    keep_active: bool = True,
) -> DataFrame:
    """Advance the output of ``build_streak_states`` through later cut-offs.

    ``new_balances`` holds the balances for those cut-offs, each with its band ``level``.
    """
    band_entry = struct("corte_mes", bands.label("level"))
    customer_bands = (
        new_balances.groupBy(CUSTOMER_ID, "corte_mes")
        .agg(expr("max(level) AS level"))
        .groupBy(CUSTOMER_ID)
        .agg(map_from_entries(collect_list(band_entry)).alias("bands"))
    )

    def update_state(state: Column, cutoff: Column) -> Column:
        observed_band = try_element_at("bands", cutoff)
        band = coalesce(observed_band, lit(bands.labels[0]))
        length = when(band == state.last_band, state.last_length + 1).otherwise(1)
        start = when(band == state.last_band, state.last_start).otherwise(cutoff)
        current_run = band, length, start
        longest_run = state.racha, state.fecha_inicio, state.fecha_fin, state.nivel
        is_active = coalesce(col("fecha_retiro") >= cutoff, lit(keep_active))
        return (
            when(~is_active | observed_band.isNull() & state.racha.isNull(), state)
            .when(
                length < state.racha,
                struct(*longest_run, *current_run).cast(state_type),
            )
            .otherwise(
                struct(length, start, cutoff, band, *current_run).cast(state_type)
            )
        )

    state_type = states.drop(CUSTOMER_ID).schema.toNullable()
    cutoff_array = array(*map(date_literal, cutoffs))
    new_state = aggregate(
        cutoff_array, struct(*state_type.names).cast(state_type), update_state
    )
    joined = states.join(customer_bands, CUSTOMER_ID, "full").join(
        get_latest_exits(exits), CUSTOMER_ID, "left"
    )
    return joined.select(CUSTOMER_ID, inline(array(new_state))).filter(
        "racha IS NOT NULL"
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(CUSTOMER_ID, "codigo_categoria").agg(
        expr("sum(cantidad_compras) AS cantidad_compras"),
        expr("max(maxima_fecha_transaccion) AS maxima_fecha_transaccion"),
    )
