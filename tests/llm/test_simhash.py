"""Test SimHash duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tarjetero.llm import plans
from tarjetero.llm.simhash import keep_representatives, find_simhash_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    find_component_roots,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, read_stored_rows


def simhash(text):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], "u8")
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_groups(rows, max_distance=4):
    fingerprints = np.array([simhash(text) for _, text in rows], "u8")
    similar_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    roots = find_component_roots(
        [doc_id for doc_id, _ in rows],
        ((rows[a][0], rows[b][0]) for a, b in similar_pairs),
    )
    return [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_near_duplicate_chain(rng, count):
    """Yield texts that each replace one word of the previous text."""
    words = generate_text(rng, 200).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        yield " ".join(words)


@pytest.mark.parametrize(
    "max_distance, cell_size", [(4, 512), (4, 2), (0, 512), (1, 3), (7, 5)]
)
def test_edge_case_rows_match_brute_force(spark, max_distance, cell_size):
    rng = random.Random(2)
    base = generate_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chain(rng, 300),
        *[base] * 100,
        generate_text(rng, 100_000),
    ]
    texts += [f"{base} {generate_text(rng, 3)}".upper() for _ in range(200)]
    rows = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))
    grouped = find_simhash_duplicates(
        documents(spark, rows), max_distance=max_distance, cell_size=cell_size
    )
    actual = grouped.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_rows(actual, brute_force_simhash_groups(rows, max_distance))


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (7, "A  B"),
        (9, "a b"),
        (None, "a b"),
        (7, "c"),
        (None, "d"),
    ]
    rows += [(None, "d"), (3, None), (2, " ")]
    grouped = find_simhash_duplicates(documents(spark, rows))
    assert_rows(grouped.select("component_id"), [(7,)] * 6 + [(None,), (2,)] * 2)
    assert_rows(
        keep_representatives(grouped).select("doc_id"), [(7,), (7,), (None,), (2,)]
    )


def test_empty_input_and_clashing_columns(spark):
    assert (
        keep_representatives(find_simhash_duplicates(documents(spark, []))).collect()
        == []
    )
    docs = with_clashing_columns(
        documents(spark, [(1, "a"), (1, "a")]), "fingerprint", "kept"
    )
    assert_extra_columns_preserved(keep_representatives(find_simhash_duplicates(docs)))


def test_job_matches_brute_force(spark, corpus):
    expected = brute_force_simhash_groups(
        [row[:2] for row in read_stored_rows(corpus, "documents")]
    )
    assert_rows(
        plans.simhash_dedup(spark, corpus),
        [(*row, row[0] == row[2]) for row in expected],
    )
