"""Test line deduplication against a brute-force, dictionary-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tarjetero.llm import plans
from tarjetero.llm.line_dedup import drop_repeated_lines, merge_bloom_filters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_rows, read_stored_rows

NOTICE = "All rights reserved by the authors"
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def brute_force_line_dedup(rows, choose=max):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_by_line = {
        line: choose(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_doc_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), (
            None if text is None else "\n".join(kept_lines)
        )


def test_keeps_repeated_lines_only_in_last_document(spark):
    rows = [
        (1, f"first\n{NOTICE}\nshort\n{NOTICE}"),
        (2, f"  {NOTICE.upper()}\r\nshort"),
        (3, f"short\n{NOTICE}\n{NOTICE}\n"),
    ]
    deduplicated_df = drop_repeated_lines(documents(spark, rows), keep="last")
    assert_rows(
        deduplicated_df.select("doc_id", "dropped_lines", "kept_text"),
        [(1, [1, 3], "first\nshort"), (2, [0], "short"), (3, [], rows[2][1])],
    )


@pytest.mark.parametrize("broadcast_blocks", [0, 2**21])
@pytest.mark.parametrize("keep, choose", [("first", min), ("last", max)])
def test_edge_case_rows_match_brute_force(spark, keep, choose, broadcast_blocks):
    rng = random.Random(1)
    lines = [generate_text(rng, rng.randrange(1, 9)) for _ in range(400)]
    lines += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        f" {NOTICE}",
        f"\v{NOTICE}\f",
    ] * 3
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[NOTICE] * 150,
        "\n".join([NOTICE, generate_text(rng, 50)] * 20_000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, NOTICE), (None, NOTICE), (None, None)]
    deduplicated_df = drop_repeated_lines(
        documents(spark, rows), keep=keep, broadcast_blocks=broadcast_blocks
    )
    assert_rows(
        deduplicated_df.select(*RESULT_COLUMNS),
        list(brute_force_line_dedup(rows, choose)),
    )


def test_merged_bloom_filters_track_bits_set_more_than_once():
    rng = np.random.default_rng(0)
    block_ids = rng.integers(0, 40, 500)
    bits = 1 << rng.integers(0, 64, 500)
    partial_filters = [
        merge_bloom_filters(block_ids[part], bits[part], 0 * bits[part])
        for part in np.s_[:99, 99:]
    ]
    merged = merge_bloom_filters(
        *(np.concatenate([bloom[i] for bloom in partial_filters]) for i in range(3))
    )
    for row in merged.to_pylist():
        values, counts = np.unique(bits[block_ids == row["block"]], return_counts=True)
        assert (row["once"], row["twice"]) == (values.sum(), values[counts > 1].sum())


def test_handles_empty_input_and_clashing_columns(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    docs_df = documents(spark, enumerate([NOTICE] * 3))
    assert_extra_columns_preserved(
        drop_repeated_lines(with_clashing_columns(docs_df, "n_lines", "kept_text"))
    )


def test_job_matches_brute_force(spark, corpus):
    rows = [row[:2] for row in read_stored_rows(corpus, "documents")]
    expected = [
        (*doc_stats, sha256(kept_text or ""))
        for *doc_stats, kept_text in brute_force_line_dedup(rows)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(plans.line_dedup(spark, corpus), expected)
