"""Incrementally maintain the transaction audit, category ranking and balance streak reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    expr,
    get,
    greatest,
    inline,
    lit,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from tarjetero.folders import scratch_folder, stage
from tarjetero.functions.bands import BALANCE_BANDS, Bands
from tarjetero.functions.dates import date_literal, parse_date
from tarjetero.operators import categories as ranking
from tarjetero.operators.calendar import Calendar
from tarjetero.operators.combine import estimate_size_bytes
from tarjetero.operators.history import (
    build_balance_calendar,
    build_balance_history,
    filter_valid_balances,
)
from tarjetero.operators.incremental import advance_streaks, build_streak_states
from tarjetero.operators.ranking import top_n
from tarjetero.schemas import CUSTOMER_ID
from tarjetero.session import SHUFFLE_PARTITIONS
from tarjetero.sinks.store import TableStore, count_rows_by_partition
from tarjetero.streaming.runner import start_update_query, use_rocksdb_state_store

AUDIT = "audit"
RANKING = "ranking"
STREAKS = "streaks"

_TIMELINES = "timelines"
_CALENDAR = "calendar"
_RANKS = "ranks"
_MIN_TASK_BYTES = 2**20


def track_transaction_audit(
    stream: DataFrame, store: TableStore, *, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts, null counts and amount ranges by month and status in the ``audit`` table."""
    month = trunc(parse_date("fecha_transaccion"), "month")
    report = stream.groupBy(month.alias("month_start"), "estado").agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({CUSTOMER_ID} IS NULL) AS null_customers"),
        expr("count_if(id_transaccion IS NULL) AS null_ids"),
        expr("count_if(codigo_categoria IS NULL) AS null_codes"),
        expr("count_if(valor_compra IS NULL) AS null_values"),
        expr("min(valor_compra) AS min_value"),
        expr("max(valor_compra) AS max_value"),
    )
    return start_update_query(
        report, store, partial(store.replace, AUDIT), every, "complete"
    )


def track_top_categories(
    stream: DataFrame,
    store: TableStore,
    customers: DataFrame,
    categories: DataFrame,
    *,
    n: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``n`` ranks of ``rank_categories`` for ``read_stored_ranking``.

    The state store holds totals per customer ID and category, and each micro-batch emits only the
    updated totals. Counts and dates never decrease, so a customer's new top rows must be among
    their previous top rows and their updated rows. Each batch therefore appends only its top
    updated rows. Earlier transactions and lower ranks are never rescanned, and ``customers`` is
    read once, when the query starts.
    """
    candidates = stage(ranking.get_top_n_candidates(customers, n))

    def process_batch(updated_totals: DataFrame) -> None:
        store.notes[_RANKS] = n
        with scratch_folder(store.spark) as scratch_dir:
            join_type = "inner" if RANKING in store else "left"
            joined = ranking.join_customer_counts(
                candidates, stage(updated_totals, scratch_dir), join_type, weighted=True
            )
            # Each ID has few rows on either side, so rank them in the join task. The window uses
            # the same key expression as ``splittable_join`` to avoid another shuffle.
            keyed = joined.withColumn("owner", greatest(CUSTOMER_ID, CUSTOMER_ID))
            top_rows = top_n(
                keyed, ["owner", "tipo_documento"], ranking.ranking_order(), n
            )
            store.accumulate(
                RANKING, top_rows.drop("owner"), partial(_rank_across_batches, n=n)
            )

    totals = ranking.count_by_category(stream, categories)
    with use_rocksdb_state_store(stream.sparkSession):
        return start_update_query(totals, store, process_batch, every, "update")


def read_stored_ranking(store: TableStore) -> DataFrame:
    """Read the ranking maintained by ``track_top_categories``."""
    return ranking.format_ranking_report(
        _rank_across_batches(store.read(RANKING), store.notes[_RANKS])
    )


def track_longest_streaks(
    stream: DataFrame,
    store: TableStore,
    exits: DataFrame,
    *,
    keep_active: bool = False,
    bands: Bands = BALANCE_BANDS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the result of ``find_longest_streaks`` for ``read_stored_streaks``.

    A new latest cut-off advances each customer's stored state without reading earlier balances.
    A late-arriving balance can split or merge any earlier streak, so each customer's bands are
    also stored as a compact timeline. Only customers with late balances are recomputed from these
    timelines, unless a new date is inserted mid-calendar, which triggers a full recompute.
    """
    spark = store.spark
    bucket = store.bucket(CUSTOMER_ID)

    def recompute_states(timelines: DataFrame, calendar: Calendar) -> DataFrame:
        # Use each band's lower bound as a representative balance.
        lower_bound = get(lit(list(bands.edges)), col("level") - 1)
        balances = _explode_timelines(timelines).withColumn("saldo", lower_bound)
        options = {"keep_active": keep_active, "bands": bands, "calendar": calendar}
        return build_streak_states(build_balance_history(balances, exits, **options))

    def process_batch(batch: DataFrame) -> None:
        levels = filter_valid_balances(batch).withColumn("level", bands.level("saldo"))
        batch_timelines = store.accumulate(
            _TIMELINES,
            _build_timelines(levels),
            lambda df: _build_timelines(_explode_timelines(df)),
            bucket,
        )
        known_dates = [
            date.fromisoformat(day) for day in store.notes.get(_CALENDAR, [])
        ]
        calendar = Calendar(spark, [*known_dates, *build_balance_calendar(batch).dates])
        store.notes[_CALENDAR] = [day.isoformat() for day in calendar.dates]
        if not known_dates or list(calendar.dates[: len(known_dates)]) != known_dates:
            store.replace_parts(
                STREAKS, recompute_states(store.read(_TIMELINES), calendar), bucket
            )
            return

        late_arrivals = batch_timelines.filter(
            expr("array_min(entries).corte_mes") <= date_literal(known_dates[-1])
        )
        late_buckets = count_rows_by_partition(late_arrivals, bucket)
        new_dates = calendar.dates[len(known_dates) :]
        buckets_to_rewrite = None if new_dates else late_buckets
        states = store.read(STREAKS, buckets_to_rewrite)
        if new_dates:
            batch_levels = _explode_timelines(batch_timelines)
            states = advance_streaks(
                states, batch_levels, exits, new_dates, bands, keep_active
            )
        if late_buckets:
            affected_timelines = store.read(_TIMELINES, late_buckets).join(
                late_arrivals, CUSTOMER_ID, "left_semi"
            )
            states = states.join(late_arrivals, CUSTOMER_ID, "left_anti").union(
                recompute_states(affected_timelines, calendar)
            )
        store.replace_parts(STREAKS, states, bucket, buckets_to_rewrite)

    return start_update_query(stream, store, process_batch, every)


def read_stored_streaks(store: TableStore) -> DataFrame:
    """Read the streaks maintained by ``track_longest_streaks``."""
    return store.read(STREAKS).drop("last_band", "last_length", "last_start")


def _rank_across_batches(rows: DataFrame, n: int) -> DataFrame:
    """Return each customer's top ``n`` rows across all batches.

    Inactive rows are placeholders, retained only until the customer has an ``active`` row.

    A single range shuffle on customer ID covers deduplicating to the latest (highest) totals,
    ranking, and sorting into report order. Since each task sorts three times, use twice the
    configured number of shuffle partitions, unless the input is small.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_partitions = min(
        2 * shuffle_partitions, estimate_size_bytes(rows) // _MIN_TASK_BYTES + 1
    )
    partitioned = rows.repartitionByRange(num_partitions, asc_nulls_last(CUSTOMER_ID))
    latest_totals = top_n(
        partitioned, [*ranking.COUNT_KEY, "active"], ranking.purchase_count_order(), 1
    )
    top_rows = top_n(
        latest_totals,
        ranking.CUSTOMER_KEY,
        [desc("active"), *ranking.ranking_order()],
        n,
    )
    has_purchases = bool_or("active").over(Window.partitionBy(*ranking.CUSTOMER_KEY))
    return (
        top_rows.withColumn("bought", has_purchases)
        .filter("active = bought")
        .select(rows.columns)
    )


def _build_timelines(levels: DataFrame) -> DataFrame:
    """Collect each customer's distinct (cut-off, band) pairs into a sorted array.

    The array size is bounded by the number of cut-offs times the number of bands.
    """
    entries = expr("sort_array(collect_set(struct(corte_mes, level))) AS entries")
    return levels.groupBy(CUSTOMER_ID).agg(entries)


def _explode_timelines(timelines: DataFrame) -> DataFrame:
    return timelines.select(CUSTOMER_ID, inline("entries"))
