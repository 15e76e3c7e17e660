"""Test source mixing against hand-computed budgets and a sort-based reference sample per leaf."""

import random
from collections import Counter, defaultdict
from itertools import groupby
from operator import attrgetter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tarjetero.llm import plans
from tarjetero.llm.mixing import MixingLevel, mix_sources
from tarjetero.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, read_stored_rows

SCHEMA = "doc_id BIGINT, text STRING, domain STRING, lang STRING, source STRING"
LEVELS = [
    MixingLevel("domain", {"web": 3, "spam": 0}),
    MixingLevel("lang"),
    MixingLevel("source", {"b": 2}),
]
LEAVES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 20,
    ("web", "fr", "a"): 200,
    ("books", "en", "c"): 1000,
    ("spam", "en", "d"): 500,
}


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"budget": 80}, [10, 20, 30, 20, 0]),
        # Source b has too few tokens. Its shortfall is reallocated only to its sibling.
        ({"budget": 400}, [130, 20, 150, 100, 0]),
        # French also has too few. English covers the shortfall, so books stays at 25%.
        ({"budget": 800}, [380, 20, 200, 200, 0]),
        # The web domain is exhausted, so the shortfall propagates to the root.
        ({"budget": 2000}, [1000, 20, 200, 780, 0]),
        ({"budget": 9999}, [1000, 20, 200, 1000, 0]),
        ({"budget": 2000, "max_epochs": 2.5}, [950, 50, 500, 500, 0]),
        ({"budget": 0}, [0, 0, 0, 0, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, options, expected
):
    paths = [path for path, tokens in LEAVES.items() for _ in range(tokens // 10)]
    docs = create_small_df(
        spark, [(n, "word " * 10, *path) for n, path in enumerate(paths)], SCHEMA
    )
    mixture = mix_sources(docs, LEVELS, **options)
    budgets = dict(zip(LEAVES, expected))
    assert {tuple(row.path): row.budget for row in mixture.budgets.collect()} == budgets
    token_totals = mixture.documents.groupBy("domain", "lang", "source").sum("n_tokens")
    assert_rows(
        token_totals, [(*path, budget) for path, budget in budgets.items() if budget]
    )


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(3000)),
    ]
    choices = (
        ["web", "web", "books", None],
        ["en", "en", None],
        ["a", "a", "a", "b", None],
    )
    rows = [
        (doc_id, text, *map(rng.choice, choices)) for doc_id, text in enumerate(texts)
    ]
    docs = create_small_df(
        spark, [*rows, *rows[20:40], (None, "no id", "web", "en", "a")], SCHEMA
    )
    mixture = mix_sources(
        docs.repartition(5), LEVELS, budget=300_001, max_epochs=3, seed=9
    )
    budgets = {tuple(row.path): row.budget for row in mixture.budgets.collect()}
    assert sum(budgets.values()) == 300_001

    doc_hash = xxhash64(lit(9), "doc_id", "text")
    epochs = docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch")
    rows_by_leaf = defaultdict(list)
    expected = []
    sort_key = attrgetter("epoch", "draw")
    for row in epochs.withColumn("draw", xxhash64(doc_hash, "epoch")).collect():
        rows_by_leaf[row.domain, row.lang, row.source].append(row)
    for path, leaf_rows in rows_by_leaf.items():
        epoch_tokens = sum(len(split_words(row.text)) for row in leaf_rows) // 3
        running_total = 0
        for (epoch, _), tied_rows in groupby(sorted(leaf_rows, key=sort_key), sort_key):
            tied_rows = [
                (row.doc_id, epoch, len(split_words(row.text))) for row in tied_rows
            ]
            tokens = sum(size for *_, size in tied_rows)
            if (
                running_total + tokens / 2 < budgets[path]
                or (epoch + 1) * epoch_tokens <= budgets[path]
            ):
                expected += tied_rows
            running_total += tokens
    assert_rows(mixture.documents.select("doc_id", "epoch", "n_tokens"), expected)


def test_different_seeds_produce_different_samples(spark):
    docs = create_small_df(
        spark, [(n, "word", "web", "en", "a") for n in range(100)], SCHEMA
    )
    samples = (
        mix_sources(docs, LEVELS, share=0.5, seed=seed).documents for seed in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in sample_df.collect()} for sample_df in samples
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_empty_input_clashing_columns_and_invalid_weights(spark):
    assert (
        mix_sources(create_small_df(spark, [], SCHEMA), LEVELS).documents.collect()
        == []
    )
    docs = with_clashing_columns(
        create_small_df(spark, [(1, "a b", *"xyz")], SCHEMA), "epoch"
    )
    assert_extra_columns_preserved(mix_sources(docs, LEVELS).documents)
    with pytest.raises(ValueError):
        MixingLevel("lang", {"en": -1})


def test_job_matches_domain_weights(spark, corpus):
    total_tokens = sum(
        len(split_words(row[1])) for row in read_stored_rows(corpus, "documents")
    )
    domain = plans.get_mixing_levels()[0]
    tokens_by_domain = Counter()
    for row in (
        plans.source_mixture(spark, corpus).withColumn("domain", domain.name).collect()
    ):
        tokens_by_domain[row.domain] += row.n_tokens
    for name, weight in domain.weights.items():
        assert tokens_by_domain[name] / total_tokens == pytest.approx(weight, rel=0.05)
