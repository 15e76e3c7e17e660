"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarjetero.llm import plans
from tarjetero.llm.substring_dedup import remove_repeated_passages
from tarjetero.llm.suffix_trees import compute_repeat_depths, count_common_prefix_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sha256,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, read_stored_rows


def brute_force_substring_dedup(rows, width=20):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width])
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), sha256(kept_text)


def collect_digests(df):
    rows = df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    return [
        (*fields, sha256(" ".join(split_words(kept_text))))
        for *fields, kept_text in rows
    ]


def test_removes_expected_spans_from_small_example(spark):
    rows = [
        (2, " x a b\tc d\ny  b c d z"),
        (1, "a b c d e"),
        (3, "n n n n n"),
        (4, "a B c"),
    ]
    deduped = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert_rows(
        deduped.select("doc_id", "removed_spans", "kept_text"),
        [
            (1, [], "a b c d e"),
            (2, [(1, 4), (6, 3)], " x y  z"),
            (3, [(1, 4)], "n "),
            (4, [], "a B c"),
        ],
    )


@pytest.mark.parametrize("group_bytes", [2**25, 100_000])
def test_edge_case_rows_match_brute_force(spark, group_bytes):
    rng = random.Random(3)
    base = generate_text(rng, 900).split()
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        "again " * 3000,
        *[" ".join(base)] * 3,
    ]
    texts += [" ".join(base[: 19 + extra]) for extra in range(3)]
    for _ in range(150):
        start = rng.randrange(800)
        edited = [
            word if rng.random() < 0.97 else "edit"
            for word in base[start : start + 200]
        ]
        texts += [
            "\n".join(edited),
            f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 5)}",
        ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    deduped = remove_repeated_passages(documents(spark, rows), group_bytes=group_bytes)
    assert_rows(collect_digests(deduped), list(brute_force_substring_dedup(rows)))


@pytest.mark.parametrize("width, vocabulary", [(1, 900), (5, 4), (12, 2)])
def test_dense_repeats_match_brute_force(spark, width, vocabulary):
    rng = random.Random(width)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60), vocabulary))
        for doc_id in range(80)
    ]
    deduped = remove_repeated_passages(
        documents(spark, rows), min_words=width, group_bytes=40_000
    )
    assert_rows(
        collect_digests(deduped), list(brute_force_substring_dedup(rows, width))
    )


@given(
    st.lists(
        st.lists(st.sampled_from([b"a ", b"ab ", b"a\x01 "]), min_size=1).map(b"".join)
    )
)
def test_repeat_depth_is_longest_common_prefix_with_any_earlier_suffix(suffixes):
    suffixes = list(dict.fromkeys(suffixes))
    sorted_suffixes = sorted(suffixes)
    positions = [suffixes.index(suffix) for suffix in sorted_suffixes]
    assert compute_repeat_depths(sorted_suffixes, positions) == [
        max(
            (
                count_common_prefix_words(suffix, earlier)
                for earlier in suffixes[:position]
            ),
            default=0,
        )
        for suffix, position in zip(sorted_suffixes, positions)
    ]


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (2, "d e f g"),
        (2, "h"),
        (None, "a b c"),
    ]
    deduped = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert_rows(deduped.select("doc_id", "kept_text"), [*rows[:3], (2, "g"), *rows[4:]])


def test_empty_input_and_clashing_columns(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    docs = with_clashing_columns(
        documents(spark, [(1, None), (2, "a")]), "n_words", "kept_text"
    )
    assert_extra_columns_preserved(remove_repeated_passages(docs))


def test_job_matches_brute_force(spark, corpus):
    expected = list(
        brute_force_substring_dedup(
            [row[:2] for row in read_stored_rows(corpus, "documents")]
        )
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows(plans.substring_dedup(spark, corpus), expected)
