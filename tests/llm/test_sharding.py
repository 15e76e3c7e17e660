"""Test bin packing against a naive best-fit-decreasing reference, and check shard invariants."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, octet_length

from tarjetero.llm import plans
from tarjetero.llm.packing import best_fit_decreasing, find_bin_capacity
from tarjetero.llm.sharding import assign_shards, write_shards
from tarjetero.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows, read_stored_rows

SIZES = st.lists(st.integers(0, 30), max_size=60)


def pack_best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, bin_id)
            for bin_id, remaining in enumerate(free_space)
            if remaining >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        _, bin_id = min(candidates, default=(0, len(free_space) - 1))
        free_space[bin_id] -= size
        yield bin_id


def count_sizes(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(SIZES, st.integers(1, 50))
def test_run_length_packing_matches_per_item_packing(sizes, capacity):
    placements = best_fit_decreasing(count_sizes(sizes), capacity)
    assert [bin_id for bin_id, count in placements for _ in range(count)] == list(
        pack_best_fit_decreasing(sizes, capacity)
    )


@given(SIZES, st.integers(1, 9))
def test_computed_capacity_respects_bin_limit(sizes, max_bins):
    assert (
        max(
            pack_best_fit_decreasing(
                sizes, find_bin_capacity(count_sizes(sizes), max_bins)
            ),
            default=0,
        )
        < max_bins
    )


def test_oversized_group_does_not_skew_other_shards():
    assert find_bin_capacity([(1000, 1), (1, 300)], 4) == 100


def test_search_tree_stays_shallow_with_many_open_bins():
    items = [(size, 1) for size in range(90_000, 60_000, -1)]
    assert len(best_fit_decreasing(items, 10**5)) == 30_000


def test_edge_case_rows_are_packed_by_best_fit(spark):
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, None, "x" * 100_000, *["hot"] * 300]
    texts += [rng.choice("abc") * rng.randrange(200) for _ in range(600)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        size = octet_length("text")
        assignments = assign_shards(
            documents(spark, rows), size, "text", capacity=1000
        ).collect()
    assert_rows([row[:2] for row in assignments], rows)
    assert_contiguous_slots(assignments)

    sizes, rows_by_text = Counter(), defaultdict(list)
    for row in assignments:
        sizes[row.text] += len((row.text or "").encode())
        rows_by_text[row.text].append(row)
    sorted_texts = sorted(
        sizes, key=lambda text: (-sizes[text], text is not None, (text or "").encode())
    )
    for text, shard in zip(
        sorted_texts, pack_best_fit_decreasing(sizes.values(), 1000)
    ):
        slots = [row.slot for row in rows_by_text[text]]
        assert {row.shard for row in rows_by_text[text]} == {shard}
        assert max(slots) - min(slots) == len(slots) - 1


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(doc_id, "x" * doc_id) for doc_id in range(60)])
    write_shards(
        assign_shards(docs, length("text"), "doc_id", shards=3), f"{tmp_path}/out"
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert [row["slot"] for row in written_rows] == list(range(len(written_rows)))
        assert sum(len(row["text"]) for row in written_rows) == 590


def test_empty_input_clashing_columns_and_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), lit(1), "text", shards=8).collect() == []
    docs = with_clashing_columns(documents(spark, [(1, "a")]), "shard", "slot")
    assert_extra_columns_preserved(assign_shards(docs, lit(1), "text", shards=8))
    with pytest.raises(ValueError):
        assign_shards(docs, lit(1), "text", shards=8, capacity=10)


def test_job_produces_eight_balanced_shards(spark, corpus):
    texts = {
        row[0]: (row[1] or "").encode() for row in read_stored_rows(corpus, "documents")
    }
    assignments = plans.balanced_shards(spark, corpus).collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in assignments], expected)
    assert_contiguous_slots(assignments)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.005 * min(shard_sizes.values())
